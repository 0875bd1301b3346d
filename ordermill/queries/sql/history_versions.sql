-- The history before and after the corrections, priced.
-- uses: upsert_order_corrections
SELECT *, quantity * unit_price AS gross, if(status IN ('completed', 'shipped'), gross, 0) AS sales
FROM (SELECT *, false AS corrected FROM order_history
      UNION ALL BY NAME SELECT *, true AS corrected FROM upsert_order_corrections)
