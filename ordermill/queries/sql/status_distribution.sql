-- uses: feed_orders
SELECT status, count(*) AS order_count,
       row_number() OVER (ORDER BY order_count DESC, status) AS sort_pos
FROM feed_orders GROUP BY status
