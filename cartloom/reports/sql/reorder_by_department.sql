-- uses: fact_order_lines
SELECT
    department,
    count(*) AS items,
    round(1000 * sum(reordered) / items) / 10 AS reorder_rate_pct,
    round(1000 * nullif(count(*) FILTER (reordered = 1), 0) / items) / 10 AS loyal_items_pct
FROM fact_order_lines
GROUP BY department
