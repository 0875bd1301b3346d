-- uses: product_summary
SELECT category,
       first(product_name ORDER BY units_ordered DESC, product_name) AS best_selling_product
FROM product_summary GROUP BY category
