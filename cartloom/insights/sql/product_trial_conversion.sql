-- uses: fact_order_lines
SELECT
    product_id, product_name, department,
    count(DISTINCT user_id) AS triers,
    count(DISTINCT user_id) FILTER (order_number > first_bought) AS adopters,
    100 * adopters / triers AS conversion_pct
FROM (
    SELECT *, min(order_number) OVER (PARTITION BY user_id, product_id) AS first_bought
    FROM fact_order_lines
    QUALIFY first_bought < max(order_number) OVER (PARTITION BY user_id)
)
GROUP BY product_id, product_name, department
HAVING triers >= 20
