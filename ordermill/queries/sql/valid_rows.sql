-- The feed rows and corrections that break no field rule, priced.
-- uses: checked_rows
SELECT *, (quantity * unit_price)::DECIMAL(20, 2) AS gross_revenue,
       if(status IN ('completed', 'shipped'), gross_revenue, 0)::DECIMAL(20, 2) AS sales_revenue,
       strftime(order_date, '%Y-%m') AS order_month
FROM (SELECT * EXCLUDE (field_faults) REPLACE (
          quantity::BIGINT AS quantity, round(unit_price, 2)::DECIMAL(20, 2) AS unit_price)
      FROM checked_rows WHERE len(field_faults) = 0)
