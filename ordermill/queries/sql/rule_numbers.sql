-- The rules in reporting order.
SELECT unnest(names) AS rule_name, generate_subscripts(names, 1)::INT AS rule_no
FROM (SELECT ['duplicate_row', 'missing_order_id', 'duplicate_order_id', 'invalid_order_date',
              'missing_customer_id', 'missing_product_id', 'missing_product_name',
              'missing_category', 'missing_country', 'invalid_quantity_type',
              'non_positive_quantity', 'invalid_unit_price_type', 'negative_unit_price',
              'unsupported_status'] AS names)
