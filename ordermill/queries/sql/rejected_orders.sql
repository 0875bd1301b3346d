-- uses: normalize_orders, judged_feed
SELECT normalize_orders.*, rejection_reasons
FROM normalize_orders JOIN judged_feed USING (row_pos) WHERE NOT accepted
