WITH cells AS (
    SELECT column_name, value, value IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
               '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
           ) AS token,
           regexp_replace(value, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
               AS trimmed
    FROM order_feed UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (row_pos, delivery_id, sent_at))))
)
SELECT column_name, count(*) - count(value) AS null_rows, count(*) FILTER (token) AS token_rows,
       count(*) FILTER (trimmed = '' AND value <> '') AS blank_rows,
       count(*) FILTER (trimmed NOT IN ('', value)) AS padded_rows,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length
FROM cells GROUP BY column_name
