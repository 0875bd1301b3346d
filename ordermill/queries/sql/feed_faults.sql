-- One row for each rule that a feed row breaks.
-- uses: judged_feed, rule_numbers
SELECT * FROM (SELECT row_pos, delivery_id, order_id, unnest(reasons) AS rule_name FROM judged_feed)
JOIN rule_numbers USING (rule_name)
