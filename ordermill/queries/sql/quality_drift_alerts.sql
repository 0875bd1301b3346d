-- uses: checked_rows
WITH counted AS (
    SELECT delivery_id, sender, received_at, count(*) AS total_rows,
           count(*) FILTER (len(field_faults) > 0) AS faulty_rows
    FROM deliveries JOIN checked_rows USING (delivery_id) WHERE sender IS NOT NULL GROUP BY ALL
), pooled AS (
    SELECT *, sum(total_rows) OVER recent AS base_rows, sum(faulty_rows) OVER recent AS base_faults
    FROM counted
    WINDOW recent AS (PARTITION BY sender ORDER BY received_at, delivery_id
                      ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT delivery_id, sender, total_rows, faulty_rows, faulty_rows / total_rows AS fault_rate,
       base_faults / base_rows AS baseline_rate,
       coalesce(5 * (faulty_rows * base_rows - base_faults * total_rows) > total_rows * base_rows,
                false) AS alert
FROM pooled
