-- uses: fact_order_lines
SELECT
    department_id, order_dow,
    count(*) AS items,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT product_id) AS products
FROM fact_order_lines
GROUP BY ALL
