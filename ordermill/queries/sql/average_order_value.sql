-- uses: order_report_run
SELECT average_order_value FROM order_report_run
