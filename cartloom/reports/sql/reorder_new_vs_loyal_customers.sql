-- uses: customer_measures
SELECT
    CASE
        WHEN total_orders = 1 THEN '1 commande'
        WHEN total_orders <= 5 THEN '2-5 commandes'
        WHEN total_orders <= 10 THEN '6-10 commandes'
        ELSE '10+ commandes'
    END AS segment,
    count(*) AS nb_users,
    round(10 * avg(avg_basket_size)) / 10 AS avg_basket,
    round(1000 * avg(reorder_rate)) / 10 AS avg_reorder_rate_pct,
    round(10 * avg(avg_days_between_orders)) / 10 AS avg_days_between_orders
FROM customer_measures
GROUP BY ALL
