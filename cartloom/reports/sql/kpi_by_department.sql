-- uses: fact_order_lines
SELECT
    department,
    count(DISTINCT order_id) AS orders,
    count(*) AS items_sold,
    round(10000 * items_sold / (SELECT count(*) FROM fact_order_lines)) / 100 AS share_of_items_pct,
    round(1000 * sum(reordered) / count(reordered)) / 10 AS reorder_rate_pct,
    count(DISTINCT product_id) AS distinct_products,
    round(10 * items_sold / distinct_products) / 10 AS items_per_product
FROM fact_order_lines
GROUP BY department
