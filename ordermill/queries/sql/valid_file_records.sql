-- The records of usable uploads that break no field rule, priced, and whether each owns its id.
-- uses: scan_order_files
WITH trimmed AS (
    SELECT file_id, record_no,
           nullif(regexp_replace(
               COLUMNS(* EXCLUDE (file_id, record_no, sales_channel, note)),
               '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '')
    FROM scan_order_files
), ranked AS (
    SELECT * REPLACE (lower(status) AS status), try_cast(quantity AS DECIMAL(38, 18)) AS units,
           try_cast(unit_price AS DECIMAL(38, 18)) AS price,
           record_no = min(record_no) OVER (PARTITION BY order_id, file_id) AS first_in_file,
           row_number() OVER (PARTITION BY order_id ORDER BY file_id, record_no) = 1 AS first_of_all
    FROM trimmed
)
SELECT file_id, order_id, product_id, product_name, category, order_date[1:7] AS order_month,
       first_in_file, first_of_all, units::BIGINT AS quantity,
       units::BIGINT * round(price, 2)::DECIMAL(20, 2) AS gross_revenue,
       if(status IN ('completed', 'shipped'), gross_revenue, 0) AS sales_revenue
FROM ranked
WHERE order_id || customer_id || product_id || product_name || category || country IS NOT NULL
  AND order_date SIMILAR TO '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'
  AND year(try_cast(order_date[1:10] AS DATE)) BETWEEN 1678 AND 2261
  AND ranked.quantity SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
  AND unit_price SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
  AND units BETWEEN 1 AND 9223372036854775807 AND units % 1 = 0
  AND price >= 0 AND price < 92233720368547758.075
  AND status IN ('pending', 'completed', 'shipped', 'cancelled')
