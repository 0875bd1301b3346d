-- uses: normalize_orders
SELECT sent.status AS raw_status, clean.status, count(*) AS row_count
FROM order_feed AS sent JOIN normalize_orders AS clean USING (row_pos) GROUP BY ALL
