-- uses: feed_faults
WITH sent AS (
    SELECT row_pos, delivery_id, accepted, sender, strftime(received_at, '%Y-%m') AS received_month
    FROM judged_feed LEFT JOIN deliveries USING (delivery_id)
), hits AS (
    SELECT sender, received_month, rule_name, rule_no, count(*) AS hit_rows
    FROM sent JOIN feed_faults USING (row_pos) GROUP BY ALL
)
SELECT sender, received_month, count(DISTINCT delivery_id) AS delivery_count,
       count(row_pos) AS total_orders, count(*) FILTER (NOT accepted) AS rejected_records,
       rejected_records / total_orders AS rejection_rate,
       first(rule_name ORDER BY hit_rows DESC NULLS LAST, rule_no) AS top_rule
FROM (FROM sent UNION ALL BY NAME FROM hits)
GROUP BY sender, received_month
