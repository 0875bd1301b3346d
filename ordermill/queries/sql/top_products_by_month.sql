-- uses: priced_history
SELECT order_month, category,
       (row_number() OVER (PARTITION BY order_month, category ORDER BY revenue DESC, product_id))
           ::INT AS product_rank,
       product_id, units_ordered, revenue,
       coalesce(revenue / nullif(sum(revenue) OVER (PARTITION BY order_month, category), 0), 0)
           AS revenue_share
FROM (SELECT order_month, category, product_id, sum(quantity)::BIGINT AS units_ordered,
             sum(sales_revenue)::DECIMAL(20, 2) AS revenue
      FROM priced_history GROUP BY ALL)
QUALIFY product_rank <= 5
