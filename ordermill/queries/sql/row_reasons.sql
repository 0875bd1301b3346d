-- uses: feed_faults
SELECT row_pos, (row_number() OVER (PARTITION BY row_pos ORDER BY rule_no))::INT AS reason_no,
       rule_name
FROM feed_faults
