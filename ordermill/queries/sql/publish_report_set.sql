-- uses: sink_summary_csv, sink_rejected_csv
SELECT 'cleaned_orders' AS artifact, count(*) AS row_count FROM sink_cleaned_csv
UNION ALL SELECT 'rejected_orders', count(*) FROM sink_rejected_csv
UNION ALL SELECT 'customer_summary', count(DISTINCT customer_id) FROM sink_cleaned_csv
UNION ALL SELECT 'product_summary', count(*) FROM sink_summary_csv
UNION ALL SELECT 'category_summary', count(DISTINCT category) FROM sink_cleaned_csv
UNION ALL SELECT 'monthly_summary', count(DISTINCT order_month) FROM sink_cleaned_csv
UNION ALL SELECT 'run_summary', 1
