-- uses: control_totals, summary_measures
SELECT table_name, metric, expected, coalesce(sum(amount), 0)::BIGINT AS actual,
       expected = actual AS matches
FROM (SELECT *, unnest(['customer', 'product', 'category', 'month']) AS table_name
      FROM (UNPIVOT control_totals ON COLUMNS(*) INTO NAME metric VALUE expected))
LEFT JOIN summary_measures USING (table_name, metric)
GROUP BY table_name, metric, expected
