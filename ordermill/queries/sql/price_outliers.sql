SELECT order_id, product_id, unit_price, median_price, product_orders,
       if(unit_price > median_price, 'high', 'low') AS direction,
       (quantity * (unit_price - median_price))::DECIMAL(20, 2) AS gross_difference
FROM order_history
JOIN (SELECT product_id, count(*) AS product_orders,
             list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
      FROM order_history GROUP BY product_id) USING (product_id)
WHERE product_orders >= 10 AND (unit_price > median_price * 5 OR unit_price * 5 < median_price)
