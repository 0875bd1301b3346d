-- uses: judged_feed, delivery_date_formats
WITH dated AS (
    SELECT date_format, strftime(detected.order_date, '%Y-%m') AS order_month,
           order_month IS NOT NULL AND reasons IN ([], ['invalid_order_date']) AS valid,
           if(valid, quantity, 0)::BIGINT AS units,
           units * round(if(valid, unit_price, 0), 2)::DECIMAL(20, 2) AS gross, status
    FROM judged_feed JOIN delivery_date_formats AS detected USING (row_pos)
)
SELECT date_format, order_month, count(*) FILTER (valid) AS valid_orders,
       count(*) FILTER (NOT valid) AS rejected_records, sum(units)::BIGINT AS units_ordered,
       sum(gross)::DECIMAL(20, 2) AS gross_revenue,
       sum(if(status IN ('completed', 'shipped'), gross, 0))::DECIMAL(20, 2) AS revenue
FROM dated
GROUP BY ALL
