-- uses: fact_order_lines
WITH calendar AS (
    SELECT
        user_id, order_number,
        sum(greatest(max(days_since_prior_order), 0)) OVER (PARTITION BY user_id ORDER BY order_number) AS day
    FROM stg_orders
    GROUP BY user_id, order_number
),
waits AS (
    SELECT
        user_id, product_id,
        day - lag(day) OVER (PARTITION BY user_id, product_id ORDER BY order_number) AS waited
    FROM (SELECT DISTINCT user_id, order_number, product_id FROM fact_order_lines)
    JOIN calendar USING (user_id, order_number)
)
SELECT
    product_id,
    count(DISTINCT user_id) AS repeat_buyers,
    count(*) AS intervals,
    avg(waited) AS mean_days,
    median(waited) AS median_days
FROM waits
WHERE waited IS NOT NULL
GROUP BY ALL
