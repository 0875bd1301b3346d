-- uses: priced_history
SELECT order_id, lag(order_id) OVER alike AS previous_order_id, customer_id, product_id,
       (order_date - lag(order_date) OVER alike)::INT AS days_apart, gross_revenue
FROM priced_history
WHERE status <> 'cancelled'
WINDOW alike AS (PARTITION BY customer_id, product_id, quantity, unit_price
                 ORDER BY order_date, order_id)
QUALIFY days_apart <= 1
