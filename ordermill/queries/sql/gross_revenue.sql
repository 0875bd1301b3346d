-- uses: feed_orders
SELECT row_pos, quantity, unit_price, (gross_revenue * 100)::BIGINT AS gross_revenue_cents
FROM feed_orders
