-- The history, priced.
SELECT *, (quantity * unit_price)::DECIMAL(20, 2) AS gross_revenue,
       if(status IN ('completed', 'shipped'), gross_revenue, 0)::DECIMAL(20, 2) AS sales_revenue,
       strftime(order_date, '%Y-%m') AS order_month
FROM order_history
