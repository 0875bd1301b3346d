-- uses: sink_summary_csv, rule_numbers
WITH totals AS (
    SELECT count(*) AS total, count(price) AS valid, count(*) FILTER (sales_revenue > 0) AS earning,
           coalesce(sum(gross_revenue), 0)::DECIMAL(20, 2) AS gross,
           coalesce(sum(sales_revenue), 0)::DECIMAL(20, 2) AS sales
    FROM judged_typed_orders
), entries AS (
    SELECT 'month' AS breakdown, order_month AS name, sum(sales_revenue)::VARCHAR AS value, 0 AS place
    FROM sink_cleaned_csv GROUP BY order_month
    UNION ALL
    SELECT 'status', status, count(*)::VARCHAR, -count(*) FROM sink_cleaned_csv GROUP BY status
    UNION ALL
    SELECT 'issue', rule_name, count(*)::VARCHAR, rule_no
    FROM judged_typed_orders JOIN rule_numbers ON rule_name IN split(rejection_reasons, ';')
    GROUP BY rule_name, rule_no
), objects AS (
    SELECT breakdown, string_agg('"' || name || '":' || value, ',' ORDER BY place, name) AS members
    FROM entries GROUP BY breakdown
)
SELECT 'typed' AS run_id, 'typed_orders' AS source, total AS total_orders, valid AS valid_orders,
       total - valid AS rejected_records,
       round_even(valid * 10000 / greatest(total, 1), 0) / 10000 AS acceptance_rate,
       round_even((total - valid) * 10000 / greatest(total, 1), 0) / 10000 AS rejection_rate,
       gross AS gross_revenue, sales AS total_sales_revenue,
       round_even(sales * 10000 / greatest(gross, 0.01), 0) / 10000 AS recognized_revenue_rate,
       (round_even(sales * 100 / greatest(earning, 1), 0)::BIGINT * 0.01)::DECIMAL(20, 2)
           AS average_order_value,
       (SELECT count(DISTINCT customer_id) FROM sink_cleaned_csv) AS unique_customers,
       (SELECT first(product_name ORDER BY units_ordered DESC, product_name) FROM sink_summary_csv)
           AS best_selling_product,
       (SELECT first(product_name ORDER BY revenue DESC, product_name) FROM sink_summary_csv)
           AS highest_revenue_product,
       (SELECT customer_id FROM sink_cleaned_csv GROUP BY customer_id
        ORDER BY sum(sales_revenue) DESC, customer_id LIMIT 1) AS highest_revenue_customer,
       concat('{', (SELECT members FROM objects WHERE breakdown = 'month'), '}') AS monthly_revenue,
       concat('{', (SELECT members FROM objects WHERE breakdown = 'status'), '}')
           AS order_status_distribution,
       concat('{', (SELECT members FROM objects WHERE breakdown = 'issue'), '}') AS issue_counts
FROM totals
