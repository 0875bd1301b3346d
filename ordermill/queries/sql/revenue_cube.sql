-- uses: priced_history
SELECT order_month, category, country, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units_ordered, sum(gross_revenue)::DECIMAL(20, 2) AS gross_revenue,
       sum(sales_revenue)::DECIMAL(20, 2) AS revenue,
       count(DISTINCT customer_id) AS unique_customers,
       (round_even(revenue * 100 / greatest(count(*) FILTER (sales_revenue > 0), 1), 0)::BIGINT
           * 0.01)::DECIMAL(20, 2) AS average_order_value
FROM priced_history GROUP BY CUBE (order_month, category, country) HAVING count(*) > 0
