-- uses: fact_order_lines, dim_product
WITH purchases AS (
    SELECT
        product_id, order_id, user_id,
        count(DISTINCT order_id) OVER (PARTITION BY product_id, user_id) > 1 AS repeated
    FROM fact_order_lines
)
SELECT
    product_id, product_name, aisle, department,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT user_id) AS unique_buyers,
    count(DISTINCT user_id) FILTER (repeated) AS repeat_buyers,
    avg(orders) OVER (PARTITION BY aisle_id) AS aisle_mean_orders
FROM dim_product LEFT JOIN purchases USING (product_id)
GROUP BY product_id, product_name, aisle, department, aisle_id
QUALIFY orders < 20
