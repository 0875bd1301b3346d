-- uses: order_report_run
SELECT acceptance_rate, rejection_rate FROM order_report_run
