-- uses: feed_copies
WITH sizes AS (SELECT delivery_id AS id, count(*) AS size FROM order_feed GROUP BY ALL)
SELECT delivery_id, source_delivery_id, own.size AS total_rows, count(*) AS repeated_rows,
       origin.size AS source_rows,
       total_rows = repeated_rows AND source_rows = repeated_rows AS full_copy
FROM feed_copies
JOIN sizes AS own ON own.id = delivery_id
JOIN sizes AS origin ON origin.id = source_delivery_id
WHERE delivery_id <> source_delivery_id
GROUP BY delivery_id, source_delivery_id, total_rows, source_rows
HAVING repeated_rows * 2 > total_rows
