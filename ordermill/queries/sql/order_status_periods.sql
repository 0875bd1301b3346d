-- uses: usable_corrections
WITH numbered AS (
    SELECT order_id, status, sent_at,
           row_number() OVER (PARTITION BY order_id ORDER BY sent_at, change_id) AS place,
           place - row_number() OVER (PARTITION BY order_id, status ORDER BY sent_at, change_id)
               AS island
    FROM usable_corrections
)
SELECT order_id, (row_number() OVER in_turn)::INT AS period_no, status, valid_from,
       lead(valid_from) OVER in_turn AS valid_to, versions, valid_to IS NULL AS is_current
FROM (SELECT order_id, status, min(place) AS start, min(sent_at) AS valid_from, count(*) AS versions
      FROM numbered GROUP BY order_id, status, island)
WINDOW in_turn AS (PARTITION BY order_id ORDER BY start)
