-- uses: feed_orders
SELECT count(*) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units_ordered,
       coalesce(sum(gross_revenue) * 100, 0)::BIGINT AS gross_revenue_cents,
       coalesce(sum(sales_revenue) * 100, 0)::BIGINT AS revenue_cents
FROM feed_orders
