-- uses: order_lines
WITH product_faults AS (
    SELECT
        *,
        CASE
            WHEN product_name IS NULL THEN 'invalid'
            WHEN (
                aisle_id IN (SELECT aisle_id FROM stg_aisles)
                AND department_id IN (SELECT department_id FROM stg_departments)
            ) IS NOT TRUE THEN 'orphan'
            WHEN row_number() OVER (PARTITION BY stg_products) > 1 THEN 'repeat'
            ELSE 'kept'
        END AS outcome
    FROM stg_products
),
order_faults AS (
    SELECT
        *, stg_orders AS content,
        if(
            user_id IS NULL OR order_hour_of_day NOT BETWEEN 0 AND 23 OR order_dow NOT BETWEEN 0 AND 6, 'invalid', NULL
        ) AS fault
    FROM stg_orders
),
judged_orders AS (
    SELECT
        *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN count(DISTINCT content) OVER rivals > 1 THEN 'conflict'
            WHEN row_number() OVER rivals > 1 THEN 'repeat'
            ELSE 'kept'
        END AS outcome
    FROM order_faults
    WINDOW rivals AS (PARTITION BY fault, order_id)
),
kept_orders AS (FROM judged_orders WHERE outcome = 'kept'),
kept_products AS (FROM product_faults WHERE outcome = 'kept'),
line_faults AS (
    SELECT
        *,
        CASE
            WHEN add_to_cart_order <= 0 OR reordered NOT IN (0, 1) THEN 'invalid'
            WHEN (
                order_id IN (SELECT order_id FROM kept_orders) AND product_id IN (SELECT product_id FROM kept_products)
            ) IS NOT TRUE THEN 'orphan'
        END AS fault
    FROM order_lines
),
judged_lines AS (
    SELECT
        *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN count(DISTINCT (add_to_cart_order, reordered)) OVER rivals > 1 THEN 'conflict'
            WHEN row_number() OVER rivals > 1 THEN 'repeat'
            ELSE 'kept'
        END AS outcome
    FROM line_faults
    WINDOW rivals AS (PARTITION BY fault, eval_set, order_id, product_id)
),
kept_lines AS (FROM judged_lines WHERE outcome = 'kept')
FROM (
    SELECT 'stg_products', outcome, count(*) FROM product_faults GROUP BY outcome
    UNION ALL SELECT 'stg_orders', outcome, count(*) FROM judged_orders GROUP BY outcome
    UNION ALL SELECT 'stg_order_products_' || eval_set, outcome, count(*) FROM judged_lines GROUP BY ALL
    UNION ALL SELECT 'fact_order_lines', 'built', count(*) FROM kept_lines
    UNION ALL SELECT 'dim_product', 'built', count(*) FROM kept_products
    UNION ALL SELECT 'dim_customer', 'built', count(DISTINCT user_id) FROM kept_lines JOIN kept_orders USING (order_id)
    UNION ALL SELECT 'dim_time', 'built', count(DISTINCT (order_dow, order_hour_of_day)) FROM kept_orders
) AS counts(table_name, outcome, row_count)
