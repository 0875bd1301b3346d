WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT customer_id, order_date, product_id
          FROM order_history WHERE status <> 'cancelled')
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (customer_id, order_date)) FROM members)
           / (a.baskets * b.baskets) AS lift
FROM members AS a JOIN members AS b USING (customer_id, order_date)
WHERE a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING pair_baskets >= 3
