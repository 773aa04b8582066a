WITH counted AS (
    SELECT
        if(opening = 1, 'Nouveau', 'Existant') AS cohort,
        (order_number - opening)::INT AS commande_n,
        count(DISTINCT user_id) AS nb_users
    FROM (SELECT *, min(order_number::BIGINT) OVER (PARTITION BY user_id) AS opening FROM stg_orders)
    WHERE user_id IS NOT NULL AND order_number <= opening + 10
    GROUP BY ALL
)
SELECT
    *,
    round(1000 * nb_users / arg_min(nb_users, commande_n) OVER (PARTITION BY cohort)) / 10 AS retention_pct
FROM counted
