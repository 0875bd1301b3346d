-- uses: checked_rows
WITH judged AS (
    SELECT *,
           row_pos = min(row_pos) OVER (PARTITION BY delivery_id, order_id)
           AND field_faults IN ([], ['unsupported_status'])
           AND list_contains(
               coalesce(supported_statuses, ['pending', 'completed', 'shipped', 'cancelled']),
               status) AS accepted,
           list_contains(coalesce(revenue_statuses, ['completed', 'shipped']), status) AS earns
    FROM deliveries
    LEFT JOIN run_profiles USING (profile_id)
    LEFT JOIN checked_rows USING (delivery_id)
), runs AS (
    SELECT delivery_id, strict_mode, max_rejection_rate, count(row_pos) AS total_orders,
           count(gross) AS valid_orders, total_orders - valid_orders AS rejected_records,
           coalesce(sum(gross), 0)::DECIMAL(20, 2) AS gross_revenue,
           coalesce(sum(gross) FILTER (earns), 0)::DECIMAL(20, 2) AS total_sales_revenue,
           count(DISTINCT customer_id) FILTER (accepted) AS unique_customers
    FROM (SELECT *, CASE WHEN accepted
                         THEN quantity::BIGINT * round(unit_price, 2)::DECIMAL(20, 2) END AS gross
          FROM judged)
    GROUP BY delivery_id, strict_mode, max_rejection_rate
)
SELECT delivery_id,
       CASE WHEN total_orders = 0 THEN 'input_error'
            WHEN strict_mode AND rejected_records > 0
              OR rejected_records > max_rejection_rate * total_orders THEN 'quality_failed'
            ELSE 'ok' END AS outcome,
       CASE outcome WHEN 'ok' THEN 0 WHEN 'quality_failed' THEN 1 ELSE 2 END AS exit_code,
       * EXCLUDE (delivery_id, strict_mode, max_rejection_rate)
FROM runs
