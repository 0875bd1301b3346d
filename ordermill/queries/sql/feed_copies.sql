-- For each feed row, the first row with equal fields and the delivery of that.
-- uses: raw_rows
SELECT row_pos, delivery_id,
       first(row_pos) OVER alike AS original_pos,
       first(delivery_id) OVER alike AS source_delivery_id
FROM raw_rows
WHERE row_pos IS NOT NULL
WINDOW alike AS (
    PARTITION BY order_id, order_date, customer_id, product_id, product_name, category, quantity,
                 unit_price, country, status, sales_channel, note
    ORDER BY row_pos)
