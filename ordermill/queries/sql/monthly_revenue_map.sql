-- uses: monthly_summary
SELECT concat('{', string_agg('"' || order_month || '":' || revenue, ',' ORDER BY sort_pos), '}')
           AS monthly_revenue
FROM monthly_summary
