-- uses: validation_counts
SELECT total_orders, rejected_records,
       coalesce(rejected_records / nullif(total_orders, 0), 0) AS rejection_rate,
       0.2::DOUBLE AS max_rejection_rate, rejected_records * 5 <= total_orders AS passed
FROM validation_counts
