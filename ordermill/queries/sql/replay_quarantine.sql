-- uses: judged_feed, winning_corrections
SELECT held.*, change_id IS NOT NULL AS released, change_id, order_month, gross_revenue,
       sales_revenue
FROM (SELECT order_id, count(*) AS rejected_rows,
             arg_min(rejection_reasons, row_pos) AS first_reasons
      FROM judged_feed WHERE order_id IS NOT NULL
      GROUP BY order_id HAVING NOT bool_or(accepted)) AS held
LEFT JOIN winning_corrections USING (order_id)
