-- The same with the field that the rule looks at, as it was sent.
-- uses: feed_faults
SELECT rule_name, row_pos, faults.delivery_id, faults.order_id,
       CASE WHEN rule_no <= 3 THEN sent.order_id
            WHEN rule_no = 4 THEN order_date
            WHEN rule_no = 5 THEN customer_id
            WHEN rule_no = 6 THEN product_id
            WHEN rule_no = 7 THEN product_name
            WHEN rule_no = 8 THEN category
            WHEN rule_no = 9 THEN country
            WHEN rule_no <= 11 THEN quantity
            WHEN rule_no <= 13 THEN unit_price
            ELSE status END AS raw_value
FROM feed_faults AS faults JOIN order_feed AS sent USING (row_pos)
