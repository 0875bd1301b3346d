WITH gaps AS (
    SELECT *,
           (order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date))::INT
                  AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM order_history
          WHERE order_date <= DATE '2024-12-31' AND status <> 'cancelled')
)
SELECT customer_id, count(*) AS order_days, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       (DATE '2024-12-31' - last_order_date)::INT AS days_since_last,
       list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap_days,
       max(gap) AS longest_gap_days, coalesce(days_since_last > longest_gap_days, false) AS overdue
FROM gaps GROUP BY customer_id
