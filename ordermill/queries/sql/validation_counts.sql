-- uses: judged_feed
SELECT count(*) AS total_orders, count(*) FILTER (accepted) AS valid_orders,
       count(*) FILTER (NOT accepted) AS rejected_records
FROM judged_feed
