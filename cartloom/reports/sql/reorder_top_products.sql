-- uses: named_product_sales
SELECT
    product_name, department, aisle,
    items_sold AS nb_appearances,
    nb_reorders,
    round(1000 * nb_reorders / items_sold) / 10 AS reorder_rate_pct,
    unique_buyers
FROM named_product_sales
WHERE items_sold >= 50
ORDER BY reorder_rate_pct DESC, product_name, department, aisle
LIMIT 20
