WITH counts AS (
    SELECT
        'stg_orders' AS table_name,
        count(*) AS rows_seen,
        count(*) - count(DISTINCT order_id) AS orders_grain_unique,
        count(*) FILTER (order_hour_of_day < 0 OR order_hour_of_day > 23) AS order_hour_range,
        count(*) FILTER (order_dow < 0 OR order_dow > 6) AS order_dow_range
    FROM stg_orders
    UNION ALL BY NAME
    SELECT
        'stg_order_products_prior' AS table_name,
        count(*) AS rows_seen,
        count(*) FILTER (add_to_cart_order < 1) AS add_to_cart_order_positive,
        count(*) FILTER (reordered < 0 OR reordered > 1) AS reordered_binary
    FROM stg_order_products_prior
    UNION ALL BY NAME
    SELECT
        'stg_order_products_train' AS table_name,
        count(*) AS rows_seen,
        count(*) FILTER (add_to_cart_order < 1) AS add_to_cart_order_positive,
        count(*) FILTER (reordered < 0 OR reordered > 1) AS reordered_binary
    FROM stg_order_products_train
)
SELECT table_name, check_name, rows_seen, violations, if(violations = 0, 'OK', 'ECHEC') AS statut
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, rows_seen)) INTO NAME check_name VALUE violations)
