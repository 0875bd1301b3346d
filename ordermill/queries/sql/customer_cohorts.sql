-- uses: priced_history
WITH members AS (
    SELECT customer_id, min(order_date) AS joined, min(order_month) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM priced_history GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', joined, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       count(*) AS order_count, sum(sales_revenue)::DECIMAL(20, 2) AS revenue
FROM priced_history JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
