-- uses: validation_counts, customer_summary, product_summary, category_summary, monthly_summary
SELECT *, (SELECT rejected_records = 0 FROM validation_counts) AS passed,
       (SELECT (rejected_records > 0)::INT FROM validation_counts) AS exit_code
FROM (SELECT 'cleaned_orders' AS artifact, valid_orders AS row_count FROM validation_counts
      UNION ALL SELECT 'rejected_orders', rejected_records FROM validation_counts
      UNION ALL SELECT 'customer_summary', count(*) FROM customer_summary
      UNION ALL SELECT 'product_summary', count(*) FROM product_summary
      UNION ALL SELECT 'category_summary', count(*) FROM category_summary
      UNION ALL SELECT 'monthly_summary', count(*) FROM monthly_summary
      UNION ALL SELECT 'run_summary', 1)
