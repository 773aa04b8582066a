WITH staged AS (
    SELECT 'stg_orders' AS table_name, to_json(t) AS fields FROM stg_orders AS t
    UNION ALL SELECT 'stg_order_products_prior', to_json(t) FROM stg_order_products_prior AS t
    UNION ALL SELECT 'stg_order_products_train', to_json(t) FROM stg_order_products_train AS t
    UNION ALL SELECT 'stg_products', to_json(t) FROM stg_products AS t
    UNION ALL SELECT 'stg_aisles', to_json(t) FROM stg_aisles AS t
    UNION ALL SELECT 'stg_departments', to_json(t) FROM stg_departments AS t
),
limits(column_name, max_length) AS (
    VALUES ('eval_set', 10), ('product_name', 500), ('aisle', 100), ('department', 100)
)
SELECT
    table_name, column_name,
    count(fields) AS row_count,
    count(fields) FILTER ((fields ->> column_name) IS NULL) AS null_rows,
    count(fields) FILTER (length(fields ->> column_name) > max_length) AS too_long_rows,
    if(column_name = 'days_since_prior_order', 0, null_rows + too_long_rows) AS violations
FROM (SELECT table_name, column_name FROM information_schema.columns WHERE starts_with(table_name, 'stg_'))
LEFT JOIN limits USING (column_name)
LEFT JOIN staged USING (table_name)
GROUP BY table_name, column_name
