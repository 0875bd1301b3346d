-- uses: feed_orders
SELECT order_month, strftime(received_at, '%Y-%m') AS received_month, count(*) AS order_count,
       count(*) FILTER (received_at::DATE - order_date > 30) AS late_orders,
       sum(sales_revenue)::DECIMAL(20, 2) AS revenue,
       (sum(revenue) OVER (PARTITION BY order_month ORDER BY received_month NULLS LAST))
           ::DECIMAL(20, 2) AS revenue_to_date
FROM feed_orders LEFT JOIN deliveries USING (delivery_id)
GROUP BY order_month, received_month
