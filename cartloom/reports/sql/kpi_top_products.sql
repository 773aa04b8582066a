-- uses: named_product_sales
SELECT * EXCLUDE (nb_reorders)
FROM named_product_sales
ORDER BY items_sold DESC, product_name, department, aisle
LIMIT 30
