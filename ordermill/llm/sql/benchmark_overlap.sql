-- Every passage of an item is tried, term by term, wherever its first term stands.
WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS terms
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), places AS (
    SELECT doc_id, place, term, list(term) OVER ahead AS onward
    FROM (SELECT doc_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS place
          FROM texts WHERE doc_id IS NOT NULL)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 13 FOLLOWING)
), passages AS (
    SELECT item_id, unnest([terms[i:i + 12] FOR i IN range(1, greatest(len(terms) - 11, 2))]) AS phrase
    FROM texts WHERE doc_id IS NULL AND len(terms) > 0
), matches AS (
    SELECT doc_id, item_id, onward[:len(phrase)] = phrase AS exact,
           unnest(range(place, place + len(phrase))) AS place
    FROM places JOIN passages ON term = phrase[1]
    WHERE list_bool_and([phrase[i] IN (onward[i - 1], onward[i], onward[i + 1]) IS TRUE
                         FOR i IN range(1, len(phrase) + 1)])
), hits AS (
    SELECT doc_id, count(DISTINCT place) FILTER (exact) AS hit, count(DISTINCT place) AS near,
           list_sort(list_distinct(list(item_id::VARCHAR) FILTER (exact))) AS items
    FROM matches GROUP BY doc_id
)
SELECT doc_id, len(terms) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, coalesce(near, 0) AS n_near
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
