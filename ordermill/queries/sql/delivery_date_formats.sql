WITH texts AS (
    SELECT row_pos, delivery_id, regexp_replace(
               order_date, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS t
    FROM order_feed
), shaped AS (
    SELECT *,
           CASE WHEN t SIMILAR TO '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?' THEN 'iso'
                WHEN t SIMILAR TO '\d\d\.\d\d\.\d{4}' THEN 'dotted'
                WHEN t SIMILAR TO '\d\d/\d\d/\d{4}' THEN 'slashed' END AS shape,
           try_cast(CASE shape WHEN 'iso' THEN t[1:10]
                               WHEN 'dotted' THEN concat_ws('-', t[7:10], t[4:5], t[1:2])
                               WHEN 'slashed' THEN concat_ws('-', t[7:10], t[1:2], t[4:5]) END
                    AS DATE) AS reading,
           year(reading) BETWEEN 1678 AND 2261 AS readable
    FROM texts
)
SELECT row_pos, delivery_id,
       arg_min(shape, row_pos) FILTER (readable) OVER (PARTITION BY delivery_id) AS date_format,
       CASE WHEN readable AND shape = date_format THEN reading END AS order_date
FROM shaped
