-- uses: judged_feed
SELECT later.row_pos, order_id, earliest.row_pos AS first_row_pos,
       1 + row_number() OVER (PARTITION BY order_id ORDER BY later.row_pos) AS occurrence,
       earliest.accepted AS first_accepted,
       later.delivery_id = earliest.delivery_id AS same_delivery,
       concat_ws(';',
           CASE WHEN later.order_date IS DISTINCT FROM earliest.order_date THEN 'order_date' END,
           CASE WHEN later.customer_id IS DISTINCT FROM earliest.customer_id THEN 'customer_id' END,
           CASE WHEN later.product_id IS DISTINCT FROM earliest.product_id THEN 'product_id' END,
           CASE WHEN later.product_name IS DISTINCT FROM earliest.product_name
                THEN 'product_name' END,
           CASE WHEN later.category IS DISTINCT FROM earliest.category THEN 'category' END,
           CASE WHEN later.quantity IS DISTINCT FROM earliest.quantity THEN 'quantity' END,
           CASE WHEN later.unit_price IS DISTINCT FROM earliest.unit_price THEN 'unit_price' END,
           CASE WHEN later.country IS DISTINCT FROM earliest.country THEN 'country' END,
           CASE WHEN later.status IS DISTINCT FROM earliest.status THEN 'status' END
       ) AS changed_fields
FROM judged_feed AS later JOIN judged_feed AS earliest USING (order_id)
WHERE later.is_repeat AND NOT earliest.is_repeat
