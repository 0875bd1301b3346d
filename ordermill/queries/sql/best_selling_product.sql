-- uses: order_report_run
SELECT best_selling_product FROM order_report_run
