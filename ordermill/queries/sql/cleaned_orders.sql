-- uses: feed_orders
SELECT row_pos, order_id, order_date, customer_id, product_id, product_name, category, quantity,
       unit_price, country, status, sales_channel, note, gross_revenue, sales_revenue, order_month
FROM feed_orders
