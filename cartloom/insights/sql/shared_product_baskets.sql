-- uses: fact_order_lines
WITH held AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM fact_order_lines)
)
SELECT
    one.product_id,
    other.product_id AS partner_id,
    one.orders,
    other.orders AS partner_orders,
    count(*) AS co_orders
FROM held AS one JOIN held AS other USING (order_id)
WHERE one.product_id <> other.product_id
GROUP BY ALL
