-- uses: checked_rows
SELECT time_bucket(INTERVAL 6 HOUR, sent_at) - to_hours(back) AS window_start, sender,
       count(*) AS total_rows, count(*) FILTER (len(field_faults) > 0) AS faulty_rows,
       faulty_rows * 5 > total_rows AS over_limit
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back
      FROM checked_rows WHERE row_pos IS NOT NULL AND sent_at IS NOT NULL)
LEFT JOIN deliveries USING (delivery_id)
GROUP BY window_start, sender
