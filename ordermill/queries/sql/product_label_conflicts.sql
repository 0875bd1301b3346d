-- uses: priced_history
WITH ranked AS (
    SELECT product_id, product_name, category, count(*) AS orders, sum(sales_revenue) AS revenue,
           row_number() OVER (
               PARTITION BY product_id ORDER BY count(*) DESC, product_name, category) AS place
    FROM priced_history GROUP BY product_id, product_name, category
)
SELECT product_id, count(*) AS label_count, count(DISTINCT product_name) AS name_count,
       count(DISTINCT category) AS category_count, arg_min(product_name, place) AS main_name,
       arg_min(category, place) AS main_category,
       (sum(orders) FILTER (place > 1))::BIGINT AS other_orders,
       (sum(revenue) FILTER (place > 1))::DECIMAL(20, 2) AS other_revenue
FROM ranked GROUP BY product_id HAVING count(*) > 1
