-- uses: fact_order_lines
WITH cells AS (
    SELECT order_dow, order_hour_of_day, count(DISTINCT order_id) AS orders, count(order_id) AS items
    FROM (SELECT (n // 24)::INT AS order_dow, (n % 24)::INT AS order_hour_of_day FROM range(168) AS week(n))
    LEFT JOIN fact_order_lines USING (order_dow, order_hour_of_day)
    GROUP BY ALL
)
SELECT
    *,
    100 * orders / nullif(sum(orders) OVER (PARTITION BY order_dow), 0) AS share_of_day_pct,
    (rank() OVER (ORDER BY orders DESC))::INT AS peak_rank
FROM cells
