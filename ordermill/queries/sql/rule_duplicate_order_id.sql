-- uses: faulty_values
SELECT * EXCLUDE (rule_name) FROM faulty_values WHERE rule_name = 'duplicate_order_id'
