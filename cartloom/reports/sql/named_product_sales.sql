-- uses: fact_order_lines
SELECT
    product_name, department, aisle,
    count(DISTINCT order_id) AS orders,
    count(*) AS items_sold,
    round(1000 * sum(reordered) / count(reordered)) / 10 AS reorder_rate_pct,
    count(DISTINCT user_id) AS unique_buyers,
    sum(reordered)::BIGINT AS nb_reorders
FROM fact_order_lines
GROUP BY ALL
