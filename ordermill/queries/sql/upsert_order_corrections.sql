-- uses: winning_corrections
WITH winners AS (
    SELECT order_id, order_date, customer_id, product_id, product_name, category, quantity,
           unit_price, country, status
    FROM winning_corrections
)
SELECT *, NULL::BIGINT AS change_id, 'unchanged' AS merge_result
FROM order_history ANTI JOIN winners USING (order_id)
UNION ALL
SELECT winners.*, change_id,
       CASE WHEN order_id NOT IN (SELECT order_id FROM order_history) THEN 'inserted'
            WHEN order_id IN (SELECT order_id FROM (FROM winners EXCEPT FROM order_history))
            THEN 'updated' ELSE 'unchanged' END
FROM winners JOIN winning_corrections USING (order_id)
