-- uses: load_orders, load_order_lines, loaded_products, landed_lines
WITH sales AS (
    SELECT
        folder, department,
        count(*) AS items,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY folder) AS share_pct,
        100 * avg(reordered) AS reorder_rate_pct
    FROM load_order_lines JOIN load_orders USING (folder, order_id) JOIN loaded_products USING (folder, product_id)
    GROUP BY folder, department
),
everywhere AS (
    SELECT folder, department, coalesce(items, 0) AS items, coalesce(share_pct, 0) AS share_pct, reorder_rate_pct
    FROM (SELECT DISTINCT folder FROM landed_lines)
    CROSS JOIN (SELECT DISTINCT department FROM sales)
    LEFT JOIN sales USING (folder, department)
)
SELECT
    *,
    lag(folder) OVER history AS previous_folder,
    items - lag(items) OVER history AS items_change,
    share_pct - lag(share_pct) OVER history AS share_change,
    reorder_rate_pct - lag(reorder_rate_pct) OVER history AS reorder_rate_change
FROM everywhere
WINDOW history AS (PARTITION BY department ORDER BY folder)
