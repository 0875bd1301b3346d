-- uses: feed_orders
SELECT row_pos, gross_revenue, sales_revenue FROM feed_orders
