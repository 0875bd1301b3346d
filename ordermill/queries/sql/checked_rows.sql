-- Those rows with clean, typed values and the list of field rules that each breaks.
-- uses: raw_rows
WITH trimmed AS (
    SELECT row_pos, delivery_id, change_id, sent_at, sales_channel, note,
           nullif(regexp_replace(
               COLUMNS(* EXCLUDE (row_pos, delivery_id, change_id, sent_at, sales_channel, note)),
               '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '')
    FROM raw_rows
), parsed AS (
    SELECT * EXCLUDE (quantity, unit_price) REPLACE (
               lower(status) AS status,
               CASE WHEN regexp_full_match(
                        order_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                     AND order_date[1:4] BETWEEN '1678' AND '2261'
                    THEN try_cast(order_date[1:10] AS DATE) END AS order_date),
           CASE WHEN regexp_full_match(
                    COLUMNS(['quantity', 'unit_price']), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(COLUMNS(['quantity', 'unit_price']) AS DECIMAL(38, 18)) END
    FROM trimmed
), bounded AS (
    SELECT * REPLACE (
        CASE WHEN abs(quantity) <= 9223372036854775807 THEN quantity END AS quantity,
        CASE WHEN abs(unit_price) < 92233720368547758.075 THEN unit_price END AS unit_price)
    FROM parsed
)
SELECT *, list_filter([
           CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
           CASE WHEN order_date IS NULL THEN 'invalid_order_date' END,
           CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
           CASE WHEN product_id IS NULL THEN 'missing_product_id' END,
           CASE WHEN product_name IS NULL THEN 'missing_product_name' END,
           CASE WHEN category IS NULL THEN 'missing_category' END,
           CASE WHEN country IS NULL THEN 'missing_country' END,
           CASE WHEN quantity IS NULL OR quantity % 1 <> 0 THEN 'invalid_quantity_type' END,
           CASE WHEN quantity <= 0 THEN 'non_positive_quantity' END,
           CASE WHEN unit_price IS NULL THEN 'invalid_unit_price_type' END,
           CASE WHEN unit_price < 0 THEN 'negative_unit_price' END,
           CASE WHEN coalesce(status, '') NOT IN ('pending', 'completed', 'shipped', 'cancelled')
                THEN 'unsupported_status' END
       ], lambda rule: rule IS NOT NULL) AS field_faults
FROM bounded
