-- uses: history_versions
SELECT strftime(order_date, '%Y-%m') AS order_month,
       count(*) FILTER (NOT corrected) AS orders_before,
       count(*) FILTER (corrected) AS orders_after,
       sum(if(corrected, 0, sales))::DECIMAL(20, 2) AS revenue_before,
       sum(if(corrected, sales, 0))::DECIMAL(20, 2) AS revenue_after,
       bool_or(order_id IN (SELECT order_id FROM history_versions
                            WHERE merge_result <> 'unchanged'))
           AS restated
FROM history_versions GROUP BY order_month
