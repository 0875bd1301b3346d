-- uses: check_file_schemas
SELECT missing_columns, duplicate_columns, count(*) AS file_count
FROM check_file_schemas GROUP BY ALL
