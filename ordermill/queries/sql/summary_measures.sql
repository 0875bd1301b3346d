-- Every measure of every row of the four summaries, money in cents.
-- uses: customer_summary, product_summary, category_summary, monthly_summary
UNPIVOT (
    SELECT table_name, sort_pos, order_count, units_ordered,
           (gross_revenue * 100)::BIGINT AS gross_revenue_cents,
           (revenue * 100)::BIGINT AS revenue_cents
    FROM (SELECT 'customer' AS table_name, * FROM customer_summary
          UNION ALL BY NAME SELECT 'product' AS table_name, * FROM product_summary
          UNION ALL BY NAME SELECT 'category' AS table_name, * FROM category_summary
          UNION ALL BY NAME SELECT 'month' AS table_name, * FROM monthly_summary)
) ON COLUMNS(* EXCLUDE (table_name, sort_pos)) INTO NAME metric VALUE amount
