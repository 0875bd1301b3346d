-- uses: order_report_run
SELECT recognized_revenue_rate FROM order_report_run
