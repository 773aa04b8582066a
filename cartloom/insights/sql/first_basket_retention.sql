-- uses: fact_order_lines
WITH openings AS (
    SELECT DISTINCT
        user_id, department,
        EXISTS (FROM stg_orders AS later WHERE later.user_id = fact.user_id AND later.order_number >= 5) AS stayed
    FROM fact_order_lines AS fact
    WHERE order_number = 1 AND user_id IS NOT NULL
)
SELECT
    department,
    count(*) AS new_customers,
    count(*) FILTER (stayed) AS retained,
    100 * retained / new_customers AS retention_pct,
    retention_pct / (SELECT nullif(100 * avg(stayed::INT), 0) FROM (SELECT DISTINCT user_id, stayed FROM openings))
        AS lift
FROM openings
GROUP BY department
