SELECT
    user_id,
    count(DISTINCT order_id) OVER history AS total_orders,
    min(order_number) OVER history AS first_order_number,
    order_number AS last_order_number,
    order_id AS last_order_id,
    days_since_prior_order AS last_gap_days,
    if(first_order_number = 1, 'Nouveau', 'Existant') AS cohort
FROM stg_orders
WHERE user_id IS NOT NULL
WINDOW history AS (PARTITION BY user_id)
QUALIFY row_number() OVER (history ORDER BY order_number DESC, order_id DESC, days_since_prior_order DESC) = 1
