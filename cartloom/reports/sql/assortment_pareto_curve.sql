-- uses: fact_order_lines
SELECT
    product_id, orders,
    row_number() OVER best_first AS rk,
    (sum(orders) OVER best_first)::BIGINT AS cum_orders,
    100 * cum_orders / sum(orders) OVER () AS cum_orders_pct
FROM (SELECT product_id, count(DISTINCT order_id) AS orders FROM fact_order_lines GROUP BY ALL)
WINDOW best_first AS (ORDER BY orders DESC, product_id)
