-- The feed judged as one run.
-- uses: checked_rows, feed_copies
WITH flagged AS (
    SELECT checked_rows.*, row_pos > original_pos AS is_copy,
           order_id IS NOT NULL AND row_pos > min(row_pos) OVER (PARTITION BY order_id) AS is_repeat
    FROM checked_rows JOIN feed_copies USING (row_pos)
)
SELECT *,
       if(is_copy, ['duplicate_row'], []) || if(is_repeat, ['duplicate_order_id'], [])
           || field_faults AS reasons,
       coalesce(array_to_string(reasons, ';'), '') AS rejection_reasons,
       len(reasons) = 0 AS accepted
FROM flagged
