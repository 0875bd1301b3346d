-- uses: faulty_values
SELECT rule_name,
       (row_number() OVER (PARTITION BY rule_name ORDER BY count(*) DESC, raw_value NULLS FIRST))
           ::INT AS value_rank,
       raw_value, count(*) AS row_count
FROM faulty_values
WHERE rule_name <> 'duplicate_row' AND rule_name NOT LIKE 'missing%'
GROUP BY rule_name, raw_value
QUALIFY value_rank <= 10
