-- The records of every decodable upload as lists of fields. Line 0 is the header.
WITH texts AS (
    SELECT file_id, regexp_replace(try(decode(file_bytes)), '^\x{FEFF}', '') || chr(10) AS text
    FROM order_files
), pieces AS (
    -- A piece is a field with the comma or line end after it, or a quote that never closes.
    SELECT file_id, unnest(found) AS piece, generate_subscripts(found, 1) AS place
    FROM (SELECT file_id, regexp_extract_all(
              text, '"(?:[^"]|"")*(?:\z|"[^,\r\n]*[,\r\n])|[^,\r\n]*[,\r\n]') AS found
          FROM texts)
), fields AS (
    SELECT *, regexp_full_match(piece, '"([^"]|"")*') AS unclosed,
           regexp_extract(piece[:-2], '(?s)^"((?:[^"]|"")*)"(.*)', ['inside', 'behind']) AS quoted,
           count(*) FILTER (piece[-1] <> ',') OVER (
               PARTITION BY file_id ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_ends
    FROM pieces
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_ends) - 1 AS record_no,
       list(if(piece[1] = '"', replace(quoted.inside, '""', '"') || quoted.behind, piece[:-2])
            ORDER BY place) AS fields,
       bool_or(unclosed) AS unclosed
FROM fields
GROUP BY file_id, line_ends
HAVING NOT bool_and(regexp_full_match(piece, '[ \t]*[\r\n]'))
