-- uses: order_report_run
SELECT highest_revenue_customer FROM order_report_run
