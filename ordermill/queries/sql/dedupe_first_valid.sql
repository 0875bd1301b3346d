-- uses: first_valid_orders
SELECT order_id, row_pos FROM first_valid_orders WHERE accepted
