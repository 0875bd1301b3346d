-- uses: judged_feed
WITH lenient AS (
    SELECT *, NOT is_copy AND len(field_faults) = 0 AS candidate FROM judged_feed
), ranked AS (
    SELECT *,
           candidate AND row_pos > min(row_pos) OVER (PARTITION BY order_id, candidate) AS follows
    FROM lenient
)
SELECT row_pos, order_id,
       coalesce(array_to_string(if(is_copy, ['duplicate_row'], [])
           || if(follows, ['duplicate_order_id'], [])
           || field_faults, ';'), '') AS rejection_reasons,
       candidate AND NOT follows AS accepted,
       candidate AND NOT follows AND NOT ranked.accepted AS rescued
FROM ranked
