-- uses: validation_counts
SELECT *, coalesce(rejected_records <= max_rejection_rate * total_orders, true) AS passed
FROM (SELECT profile_id, max_rejection_rate,
             (SELECT total_orders FROM validation_counts) AS total_orders,
             (SELECT rejected_records FROM validation_counts) AS rejected_records
      FROM run_profiles)
