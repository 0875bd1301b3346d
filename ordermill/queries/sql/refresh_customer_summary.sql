-- uses: history_versions
SELECT customer_id,
       CASE WHEN bool_and(corrected) THEN 'added'
            WHEN bool_or(corrected) THEN 'changed' ELSE 'removed' END AS change_kind,
       count(*) FILTER (corrected) AS order_count,
       sum(if(corrected, quantity, 0))::BIGINT AS units_ordered,
       sum(if(corrected, gross, 0))::DECIMAL(20, 2) AS gross_revenue,
       sum(if(corrected, sales, 0))::DECIMAL(20, 2) AS revenue,
       sum(side)::BIGINT AS order_count_change, sum(side * sales)::DECIMAL(20, 2) AS revenue_change
FROM (SELECT *, if(corrected, 1, -1) AS side FROM history_versions)
GROUP BY customer_id
HAVING sum(side) <> 0 OR sum(side * quantity) <> 0 OR sum(side * gross) <> 0 OR revenue_change <> 0
