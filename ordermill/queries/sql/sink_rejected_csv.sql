-- uses: judged_typed_orders
SELECT row_pos, order_id, order_date, customer_id, product_id, product_name, category,
       quantity::DECIMAL(38, 18) AS quantity, unit_price, country, status, rejection_reasons
FROM judged_typed_orders WHERE rejection_reasons <> ''
