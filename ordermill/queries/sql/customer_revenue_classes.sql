-- uses: priced_history
WITH ranked AS (
    SELECT *, row_number() OVER best_first AS sort_pos,
           (sum(revenue) OVER best_first)::DECIMAL(20, 2) AS cumulative_revenue,
           sum(revenue) OVER () AS overall
    FROM (SELECT customer_id, sum(sales_revenue)::DECIMAL(20, 2) AS revenue
          FROM priced_history GROUP BY customer_id)
    WINDOW best_first AS (ORDER BY revenue DESC, customer_id DESC)
)
SELECT * EXCLUDE (overall),
       coalesce(cumulative_revenue / nullif(overall, 0), 0) AS cumulative_share,
       CASE WHEN cumulative_revenue - revenue < 0.80 * overall THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * overall THEN 'B'
            ELSE 'C' END AS revenue_class
FROM ranked
