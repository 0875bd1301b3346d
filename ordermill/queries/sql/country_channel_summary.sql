-- uses: feed_orders
SELECT country, sales_channel, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units_ordered, sum(gross_revenue)::DECIMAL(20, 2) AS gross_revenue,
       sum(sales_revenue)::DECIMAL(20, 2) AS revenue
FROM feed_orders GROUP BY ALL
