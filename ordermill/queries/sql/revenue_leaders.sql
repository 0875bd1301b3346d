-- uses: product_summary, customer_summary
SELECT 'best_selling_product' AS leader,
       first(product_name ORDER BY units_ordered DESC, product_name) AS label,
       max(units_ordered) AS leading_value
FROM product_summary
UNION ALL
SELECT 'highest_revenue_product', first(product_name ORDER BY revenue DESC, product_name),
       (max(revenue) * 100)::BIGINT
FROM product_summary
UNION ALL
SELECT 'highest_revenue_customer', first(customer_id ORDER BY revenue DESC, customer_id),
       (max(revenue) * 100)::BIGINT
FROM customer_summary
