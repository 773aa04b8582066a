SELECT
    user_id,
    min(order_number) AS first_number,
    max(order_number) AS last_number,
    last_number::BIGINT - first_number + 1 - count(DISTINCT order_number) AS missing_numbers,
    count(DISTINCT order_number) FILTER (carriers > 1) AS shared_numbers,
    count(DISTINCT order_id) FILTER (order_number = 1 AND has_gap) AS first_with_gap,
    count(DISTINCT order_id) FILTER (order_number > 1 AND NOT has_gap) AS later_without_gap
FROM (
    SELECT
        *,
        days_since_prior_order IS NOT NULL AS has_gap,
        count(DISTINCT order_id) OVER (PARTITION BY user_id, order_number) AS carriers
    FROM stg_orders
    WHERE user_id IS NOT NULL
)
GROUP BY user_id
HAVING missing_numbers + shared_numbers + first_with_gap + later_without_gap > 0
