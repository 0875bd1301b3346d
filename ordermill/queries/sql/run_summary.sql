-- uses: order_report_run, monthly_revenue_map, status_distribution, issue_counts
SELECT *, (FROM monthly_revenue_map) AS monthly_revenue,
       (SELECT concat('{', string_agg('"' || status || '":' || order_count, ',' ORDER BY sort_pos),
                      '}')
        FROM status_distribution) AS order_status_distribution,
       (SELECT concat('{', string_agg('"' || rule_name || '":' || row_count, ',' ORDER BY rule_no),
                      '}')
        FROM issue_counts) AS issue_counts
FROM order_report_run
