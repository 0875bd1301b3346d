-- The feed and the corrections in one table, with missing-value tokens as nulls.
SELECT row_pos, delivery_id, change_id, sent_at,
       CASE WHEN COLUMNS(* EXCLUDE (row_pos, delivery_id, change_id, sent_at)) NOT IN (
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN COLUMNS(* EXCLUDE (row_pos, delivery_id, change_id, sent_at)) END
FROM (FROM order_feed UNION ALL BY NAME FROM order_corrections)
