-- uses: scan_orders_csv
SELECT order_id, min(row_pos) AS first_row_pos, max(row_pos) AS last_row_pos
FROM scan_orders_csv GROUP BY order_id
