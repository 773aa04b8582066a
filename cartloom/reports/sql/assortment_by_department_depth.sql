-- uses: dim_product, kpi_by_department
SELECT
    department,
    count(*) AS nb_products,
    count(DISTINCT aisle_id) AS nb_aisles,
    round(10 * nb_products / nb_aisles) / 10 AS products_per_aisle,
    items_sold AS total_items,
    round(10 * items_sold / nb_products) / 10 AS items_per_product
FROM dim_product JOIN kpi_by_department USING (department)
GROUP BY department, items_sold
