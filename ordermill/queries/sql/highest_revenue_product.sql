-- uses: order_report_run
SELECT highest_revenue_product FROM order_report_run
