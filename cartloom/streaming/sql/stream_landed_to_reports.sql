-- uses: load_orders, load_order_lines, loaded_products
SELECT
    folder, department,
    count(DISTINCT order_id) AS orders,
    count(*) AS items_sold,
    round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY folder)) / 100 AS share_of_items_pct,
    round(1000 * sum(reordered) / count(reordered)) / 10 AS reorder_rate_pct,
    count(DISTINCT product_id) AS distinct_products,
    round(10 * items_sold / distinct_products) / 10 AS items_per_product
FROM load_order_lines JOIN load_orders USING (folder, order_id) JOIN loaded_products USING (folder, product_id)
GROUP BY folder, department
