-- uses: feed_faults
SELECT rule_name, rule_no, count(*) AS row_count FROM feed_faults GROUP BY ALL
