-- uses: winning_corrections
SELECT order_id, change_id, sent_at, customer_id, status, gross_revenue, sales_revenue, versions
FROM winning_corrections
