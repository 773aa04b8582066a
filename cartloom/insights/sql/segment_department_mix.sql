-- uses: fact_order_lines, segmented_customers
WITH cells AS (
    SELECT segment, department, count(*) AS items, count(DISTINCT fact.user_id) AS buyers
    FROM fact_order_lines AS fact
    JOIN segmented_customers AS customer ON fact.user_id IS NOT DISTINCT FROM customer.user_id
    GROUP BY ALL
)
SELECT
    *,
    100 * items / sum(items) OVER (PARTITION BY segment) AS share_pct,
    share_pct / (100 * sum(items) OVER (PARTITION BY department) / sum(items) OVER ()) AS affinity
FROM cells
