-- uses: scan_null_tokens
SELECT * REPLACE (row_number() OVER (ORDER BY row_pos) AS row_pos) FROM scan_null_tokens
