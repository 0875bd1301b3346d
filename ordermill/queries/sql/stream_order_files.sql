-- uses: file_report_runs
SELECT received_at::DATE AS received_date, count(*) AS file_count,
       count(*) FILTER (outcome <> 'ok') AS refused_files,
       coalesce(sum(total_orders), 0)::BIGINT AS total_orders,
       coalesce(sum(rejected_records), 0)::BIGINT AS rejected_records,
       coalesce(sum(total_sales_revenue), 0)::DECIMAL(20, 2) AS total_sales_revenue
FROM file_report_runs JOIN order_files USING (file_id) GROUP BY ALL
