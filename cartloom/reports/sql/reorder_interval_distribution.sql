WITH gaps AS (SELECT order_id, days_since_prior_order AS days FROM stg_orders WHERE days IS NOT NULL),
counted AS (
    SELECT
        CASE
            WHEN days <= 3 THEN '0-3 jours'
            WHEN days <= 7 THEN '4-7 jours'
            WHEN days <= 14 THEN '8-14 jours'
            WHEN days <= 21 THEN '15-21 jours'
            WHEN days <= 30 THEN '22-30 jours'
            ELSE '30+ jours'
        END AS interval_bucket,
        count(DISTINCT order_id) AS nb_orders
    FROM gaps
    GROUP BY ALL
)
SELECT *, round(1000 * nb_orders / sum(nb_orders) OVER ()) / 10 AS pct
FROM counted
