-- uses: normalize_orders
SELECT sent.order_date AS raw_order_date, clean.order_date, count(*) AS row_count
FROM order_feed AS sent JOIN normalize_orders AS clean USING (row_pos) GROUP BY ALL
