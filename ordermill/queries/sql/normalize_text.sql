-- uses: normalize_orders
SELECT row_pos, order_id, customer_id, product_id, product_name, category, country
FROM normalize_orders
