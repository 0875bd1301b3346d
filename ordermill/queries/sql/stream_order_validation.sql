-- uses: feed_orders
SELECT row_pos, judged_feed.order_id, rejection_reasons, accepted, gross_revenue, sales_revenue
FROM judged_feed LEFT JOIN feed_orders USING (row_pos)
