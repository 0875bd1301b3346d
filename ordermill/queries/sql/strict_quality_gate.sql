-- uses: validation_counts
SELECT rejected_records, rejected_records = 0 AS passed FROM validation_counts
