-- uses: feed_orders
SELECT row_pos, status, (sales_revenue * 100)::BIGINT AS revenue_cents FROM feed_orders
