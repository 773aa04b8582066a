-- uses: fact_order_lines
WITH bought AS (
    SELECT DISTINCT user_id, dense_rank() OVER (PARTITION BY user_id ORDER BY order_number) AS nth, product_id, aisle_id
    FROM fact_order_lines
    WHERE user_id IS NOT NULL
),
bought_next AS (SELECT * REPLACE (nth - 1 AS nth) FROM bought),
given_up AS (FROM bought EXCEPT FROM bought_next),
taken_up AS (FROM bought_next EXCEPT FROM bought),
pairs AS (
    SELECT
        given_up.product_id, taken_up.product_id AS substitute_id,
        count(DISTINCT user_id) AS switchers, count(*) AS switches
    FROM given_up JOIN taken_up USING (user_id, nth, aisle_id)
    GROUP BY ALL
)
SELECT
    product_id, substitute_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY switchers DESC, switches DESC, substitute_id))::INT AS rk,
    switchers, switches
FROM pairs
QUALIFY rk <= 3
