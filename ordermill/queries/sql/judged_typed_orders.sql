-- The typed orders, normalised, judged and, where accepted, priced.
WITH numbers AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(unit_price) THEN unit_price + 0 END AS unit_price)
    FROM typed_orders
), clean AS (
    SELECT row_pos, order_date::DATE AS order_date, quantity,
           CASE WHEN unit_price < 0 AND unit_price > -1e-18 THEN -0.000000000000000001
                WHEN abs(unit_price) < 92233720368547758.075
                THEN unit_price::VARCHAR::DECIMAL(38, 18) END AS unit_price,
           nullif(regexp_replace(
               COLUMNS(* EXCLUDE (row_pos, order_date, quantity, unit_price, is_copy)),
               '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), ''),
           is_copy
    FROM (SELECT *, row_pos > min(row_pos) OVER (
                        PARTITION BY order_id, order_date, customer_id, product_id, product_name,
                                     category, quantity, unit_price, country, status) AS is_copy
          FROM numbers)
), judged AS (
    SELECT * REPLACE (lower(status) AS status), concat_ws(';',
        CASE WHEN is_copy THEN 'duplicate_row' END,
        CASE WHEN order_id IS NULL THEN 'missing_order_id'
             WHEN row_pos > min(row_pos) OVER (PARTITION BY order_id) THEN 'duplicate_order_id' END,
        CASE WHEN order_date IS NULL THEN 'invalid_order_date' END,
        CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
        CASE WHEN product_id IS NULL THEN 'missing_product_id' END,
        CASE WHEN product_name IS NULL THEN 'missing_product_name' END,
        CASE WHEN category IS NULL THEN 'missing_category' END,
        CASE WHEN country IS NULL THEN 'missing_country' END,
        CASE WHEN quantity IS NULL THEN 'invalid_quantity_type'
             WHEN quantity <= 0 THEN 'non_positive_quantity' END,
        CASE WHEN unit_price IS NULL THEN 'invalid_unit_price_type'
             WHEN unit_price < 0 THEN 'negative_unit_price' END,
        CASE WHEN lower(coalesce(status, ''))
                  NOT IN ('pending', 'completed', 'shipped', 'cancelled')
             THEN 'unsupported_status' END) AS rejection_reasons
    FROM clean
)
SELECT *, CASE WHEN rejection_reasons = '' THEN strftime(order_date, '%Y-%m') END AS order_month,
       CASE WHEN rejection_reasons = '' THEN round(unit_price, 2)::DECIMAL(20, 2) END AS price,
       (quantity * price)::DECIMAL(20, 2) AS gross_revenue,
       (gross_revenue * (status IN ('completed', 'shipped'))::INT)::DECIMAL(20, 2) AS sales_revenue
FROM judged
