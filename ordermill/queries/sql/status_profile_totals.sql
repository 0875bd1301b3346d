-- uses: judged_feed
WITH priced AS (
    SELECT profile_id, row_pos, quantity::BIGINT * round(unit_price, 2)::DECIMAL(20, 2) AS gross,
           if(list_contains(coalesce(revenue_statuses, ['completed', 'shipped']), status), gross, 0)
               AS sales
    FROM run_profiles
    LEFT JOIN judged_feed
      ON rejection_reasons IN ('', 'unsupported_status')
     AND list_contains(
             coalesce(supported_statuses, ['pending', 'completed', 'shipped', 'cancelled']), status)
)
SELECT profile_id, count(row_pos) AS valid_orders,
       (SELECT count(*) FROM order_feed) - valid_orders AS rejected_records,
       coalesce(sum(gross), 0)::DECIMAL(20, 2) AS gross_revenue,
       coalesce(sum(sales), 0)::DECIMAL(20, 2) AS total_sales_revenue,
       round_even(total_sales_revenue * 1000000 / greatest(gross_revenue * 100, 1), 0) / 10000
           AS recognized_revenue_rate,
       (round_even(total_sales_revenue * 100 / greatest(count(*) FILTER (sales > 0), 1), 0)::BIGINT
           * 0.01)::DECIMAL(20, 2) AS average_order_value
FROM priced GROUP BY profile_id
