-- uses: usable_corrections
WITH fixes AS (
    SELECT order_id, sent_at AS fixed_at, min(change_id) AS fix_id
    FROM usable_corrections GROUP BY ALL
), waits AS (
    SELECT row_pos, faulty.order_id, fix_id, epoch_us(fixed_at) - epoch_us(sent_at) AS micros,
           fixed_at <= sent_at + INTERVAL 168 HOUR AS in_time
    FROM (FROM checked_rows WHERE row_pos IS NOT NULL AND len(field_faults) > 0
                              AND order_id IS NOT NULL AND sent_at IS NOT NULL) AS faulty
    ASOF LEFT JOIN fixes ON faulty.order_id = fixes.order_id AND sent_at <= fixed_at
)
SELECT row_pos, order_id, CASE WHEN in_time THEN fix_id END AS change_id,
       CASE WHEN in_time THEN micros // 1000000 END AS wait_seconds
FROM waits
