-- uses: judged_typed_orders
SELECT row_pos, order_id, order_date, customer_id, product_id, product_name, category, quantity,
       price AS unit_price, country, status, gross_revenue, sales_revenue, order_month
FROM judged_typed_orders WHERE rejection_reasons = ''
