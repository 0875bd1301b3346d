-- uses: normalize_orders
SELECT sent.quantity AS raw_quantity, clean.quantity, sent.unit_price AS raw_unit_price,
       clean.unit_price, count(*) AS row_count
FROM order_feed AS sent JOIN normalize_orders AS clean USING (row_pos) GROUP BY ALL
