-- uses: check_file_schemas
WITH bound AS (
    SELECT file_id, record.record_no, map(header.fields, [
               CASE WHEN field NOT IN (
                   '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                   '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
               THEN field END FOR field IN list_resize(record.fields, len(header.fields))]) AS v
    FROM check_file_schemas
    JOIN file_lines AS header USING (file_id)
    JOIN file_lines AS record USING (file_id)
    WHERE schema_ok AND header.record_no = 0 AND record.record_no > 0
)
SELECT file_id, record_no, v['order_id'] AS order_id, v['order_date'] AS order_date,
       v['customer_id'] AS customer_id, v['product_id'] AS product_id,
       v['product_name'] AS product_name, v['category'] AS category, v['quantity'] AS quantity,
       v['unit_price'] AS unit_price, v['country'] AS country, v['status'] AS status,
       v['sales_channel'] AS sales_channel, v['note'] AS note
FROM bound
