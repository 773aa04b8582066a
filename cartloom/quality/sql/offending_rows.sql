-- uses: fact_order_lines
-- Every checked row once for each check that it fails.
FROM (
    SELECT order_id, NULL::BIGINT AS product_id, unnest([
        if(row_number() OVER (PARTITION BY order_id) > 1, 'orders_grain_unique', NULL),
        if(order_hour_of_day < 0 OR order_hour_of_day > 23, 'order_hour_range', NULL),
        if(order_dow < 0 OR order_dow > 6, 'order_dow_range', NULL)
    ]) AS check_name
    FROM stg_orders
    UNION ALL
    SELECT order_id, product_id, unnest([
        if(user_id IS NULL, 'fact_lines_no_orphan_orders', NULL),
        if(product_name IS NULL, 'fact_lines_no_orphan_products', NULL),
        if(add_to_cart_order < 1, 'add_to_cart_order_positive', NULL),
        if(reordered < 0 OR reordered > 1, 'reordered_binary', NULL)
    ])
    FROM fact_order_lines
    UNION ALL
    SELECT NULL, product_id, unnest([
        if(aisle IS NULL, 'products_no_orphan_aisle', NULL),
        if(department IS NULL, 'products_no_orphan_dept', NULL)
    ])
    FROM stg_products NATURAL LEFT JOIN stg_aisles NATURAL LEFT JOIN stg_departments
)
WHERE check_name IS NOT NULL
