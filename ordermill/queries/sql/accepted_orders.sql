-- uses: judged_feed
SELECT row_pos, order_id, order_date, customer_id, product_id, product_name, category,
       quantity::BIGINT AS quantity, unit_price, country, status
FROM judged_feed WHERE accepted
