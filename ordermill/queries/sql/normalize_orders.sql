-- uses: checked_rows
SELECT row_pos, order_id, order_date, customer_id, product_id, product_name, category, quantity,
       unit_price, country, status, sales_channel, note
FROM checked_rows WHERE row_pos IS NOT NULL
