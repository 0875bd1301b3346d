-- uses: order_report_run
SELECT unique_customers FROM order_report_run
