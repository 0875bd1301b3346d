-- uses: feed_orders
SELECT *, 'history' AS origin FROM order_history
UNION ALL
SELECT order_id, order_date, customer_id, product_id, product_name, category, quantity, unit_price,
       country, status, 'feed'
FROM feed_orders ANTI JOIN order_history USING (order_id)
