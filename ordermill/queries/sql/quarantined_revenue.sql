-- uses: judged_feed
WITH held AS (
    SELECT *, CASE WHEN NOT regexp_matches(rejection_reasons, 'quantity|unit_price')
                   THEN quantity::BIGINT * round(unit_price, 2)::DECIMAL(20, 2) END AS gross
    FROM judged_feed WHERE NOT (accepted OR is_copy OR is_repeat)
)
SELECT strftime(order_date, '%Y-%m') AS order_month, reasons[1] AS first_reason,
       count(*) AS row_count, count(gross) AS priced_rows,
       coalesce(sum(gross), 0)::DECIMAL(20, 2) AS held_gross_revenue,
       coalesce(sum(gross) FILTER (status IN ('completed', 'shipped')), 0)::DECIMAL(20, 2)
           AS held_revenue
FROM held GROUP BY ALL
