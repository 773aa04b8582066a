-- uses: fact_order_lines
SELECT
    product_name, department,
    left(product_name, 35) AS label,
    count(*) AS nb_appearances,
    sum(reordered)::BIGINT AS nb_reorders,
    round(1000 * nb_reorders / nb_appearances) / 10 AS reorder_rate_pct,
    count(DISTINCT user_id) AS unique_buyers
FROM fact_order_lines
GROUP BY product_name, department
HAVING nb_appearances >= 50
ORDER BY reorder_rate_pct DESC, product_name, department
LIMIT 15
