-- uses: priced_history
SELECT days.country, days.order_date,
       count(*) FILTER (past.order_date = days.order_date) AS order_count,
       (sum(sales_revenue) FILTER (past.order_date = days.order_date))::DECIMAL(20, 2) AS revenue,
       (sum(sales_revenue) FILTER (past.order_date > days.order_date - 7))::DECIMAL(20, 2)
           AS revenue_7d,
       sum(sales_revenue)::DECIMAL(20, 2) AS revenue_28d,
       count(DISTINCT customer_id) AS customers_28d
FROM (SELECT DISTINCT country, order_date FROM order_history) AS days
JOIN priced_history AS past
  ON past.country = days.country
 AND past.order_date BETWEEN days.order_date - 27 AND days.order_date
GROUP BY days.country, days.order_date
