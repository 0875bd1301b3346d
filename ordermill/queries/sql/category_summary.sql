-- uses: feed_orders
SELECT category, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units_ordered, sum(gross_revenue)::DECIMAL(20, 2) AS gross_revenue,
       sum(sales_revenue)::DECIMAL(20, 2) AS revenue,
       row_number() OVER (ORDER BY revenue DESC, category DESC) AS sort_pos
FROM feed_orders GROUP BY category
