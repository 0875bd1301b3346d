-- uses: feed_faults
WITH hits AS (SELECT *, count(*) OVER (PARTITION BY rule_name) AS rule_rows FROM feed_faults)
SELECT a.rule_name AS rule_a, b.rule_name AS rule_b, count(*) AS both_rows, a.rule_rows AS rows_a,
       b.rule_rows AS rows_b, both_rows / (rows_a + rows_b - both_rows) AS overlap
FROM hits AS a JOIN hits AS b ON a.row_pos = b.row_pos AND a.rule_no < b.rule_no
GROUP BY rule_a, rule_b, rows_a, rows_b
