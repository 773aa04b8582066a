-- uses: order_lines, order_copies
WITH traced AS (
    SELECT
        eval_set, order_id, order_rows,
        CASE
            WHEN order_rows IS NULL THEN 'unknown_order'
            WHEN stg_products.product_id IS NULL THEN 'unknown_product'
            WHEN aisle IS NULL THEN 'unknown_aisle'
            WHEN department IS NULL THEN 'unknown_department'
            WHEN order_rows > 1 THEN 'multiplied'
            ELSE 'kept'
        END AS outcome
    FROM order_lines
    LEFT JOIN order_copies USING (order_id)
    LEFT JOIN stg_products ON stg_products.product_id = order_lines.product_id
    LEFT JOIN stg_aisles USING (aisle_id)
    LEFT JOIN stg_departments USING (department_id)
)
SELECT
    eval_set, outcome,
    count(*) AS lines,
    count(DISTINCT order_id) AS orders,
    sum(if(outcome IN ('kept', 'multiplied'), order_rows, 0))::BIGINT AS fact_rows
FROM traced
GROUP BY ALL
