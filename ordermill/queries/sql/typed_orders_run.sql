-- uses: judged_typed_orders
SELECT row_pos, order_id, rejection_reasons, order_month, price AS unit_price, gross_revenue,
       sales_revenue
FROM judged_typed_orders
