-- uses: priced_history
SELECT order_month, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units_ordered, sum(gross_revenue)::DECIMAL(20, 2) AS gross_revenue,
       sum(sales_revenue)::DECIMAL(20, 2) AS revenue,
       row_number() OVER (ORDER BY order_month) AS sort_pos
FROM priced_history GROUP BY order_month
