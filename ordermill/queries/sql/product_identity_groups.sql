-- uses: priced_history
WITH RECURSIVE anchors AS (
    SELECT DISTINCT product_id, min(product_id) OVER (PARTITION BY product_name) AS anchor
    FROM order_history
), links(one, other) AS (
    SELECT product_id, anchor FROM anchors UNION SELECT anchor, product_id FROM anchors
), reached(product_id, start) AS (
    SELECT anchor, anchor FROM anchors
    UNION
    SELECT other, start FROM reached JOIN links ON one = product_id WHERE start < other
), members AS (
    SELECT product_id, min(start) AS group_id FROM reached GROUP BY product_id
)
SELECT * FROM members
JOIN (SELECT group_id, count(DISTINCT product_id) AS group_products,
             count(DISTINCT product_name) AS group_names,
             sum(sales_revenue)::DECIMAL(20, 2) AS group_revenue
      FROM priced_history JOIN members USING (product_id) GROUP BY group_id) USING (group_id)
