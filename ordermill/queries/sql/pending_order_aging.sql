-- uses: priced_history
SELECT category,
       CASE WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 365 THEN '91-365' ELSE '366+' END AS age_band,
       count(*) AS order_count, sum(gross_revenue)::DECIMAL(20, 2) AS pending_gross,
       min(order_date) AS oldest_order_date,
       coalesce(pending_gross / nullif(sum(pending_gross) OVER (PARTITION BY category), 0), 0)
           AS pending_share
FROM (SELECT *, DATE '2024-12-31' - order_date AS age FROM priced_history WHERE status = 'pending')
GROUP BY category, age_band
