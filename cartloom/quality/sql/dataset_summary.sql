-- uses: fact_order_lines
FROM (VALUES
    ('orders', (SELECT count(*) FROM stg_orders)),
    ('users', (SELECT count(DISTINCT user_id) FROM stg_orders)),
    ('products', (SELECT count(*) FROM stg_products)),
    ('order_lines', (SELECT count(*) FROM fact_order_lines)),
    ('departments', (SELECT count(*) FROM stg_departments)),
    ('aisles', (SELECT count(*) FROM stg_aisles))
) AS sizes(entity, n)
