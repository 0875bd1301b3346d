-- uses: order_report_run
SELECT gross_revenue, total_sales_revenue FROM order_report_run
