-- uses: fact_order_lines
SELECT
    department, aisle,
    count(DISTINCT order_id) AS orders,
    count(*) AS items_sold,
    round(1000 * sum(reordered) / count(reordered)) / 10 AS reorder_rate_pct,
    count(DISTINCT product_id) AS distinct_products
FROM fact_order_lines
GROUP BY ALL
