-- uses: feed_orders
SELECT row_pos, order_date, order_month FROM feed_orders
