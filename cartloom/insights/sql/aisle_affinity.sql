-- uses: fact_order_lines, basket_sizes
WITH held AS (
    SELECT order_id, aisle_id, count(*) OVER (PARTITION BY aisle_id) AS orders
    FROM (SELECT DISTINCT order_id, aisle_id FROM fact_order_lines)
)
SELECT
    one.aisle_id AS aisle_a,
    other.aisle_id AS aisle_b,
    count(*) AS co_orders,
    one.orders AS orders_a,
    other.orders AS orders_b,
    co_orders / (SELECT count(*) FROM basket_sizes) AS support,
    co_orders / orders_a AS confidence_a_to_b,
    co_orders / orders_b AS confidence_b_to_a,
    co_orders * (SELECT count(*) FROM basket_sizes) / (orders_a * orders_b) AS lift
FROM held AS one JOIN held AS other USING (order_id)
WHERE one.aisle_id < other.aisle_id
GROUP BY one.aisle_id, other.aisle_id, one.orders, other.orders
HAVING co_orders >= 100
