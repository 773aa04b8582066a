-- uses: fact_order_lines, segmented_customers
WITH habits AS (
    SELECT
        user_id, product_id, product_name,
        count(DISTINCT order_id) AS orders,
        max(order_number) AS last_order_number
    FROM fact_order_lines JOIN segmented_customers USING (user_id)
    WHERE segment = 'Clients à risque'
    GROUP BY ALL
)
SELECT user_id, (row_number() OVER favourites)::INT AS rk, * EXCLUDE (user_id)
FROM habits
WINDOW favourites AS (PARTITION BY user_id ORDER BY orders DESC, last_order_number DESC, product_id)
QUALIFY rk <= 3
