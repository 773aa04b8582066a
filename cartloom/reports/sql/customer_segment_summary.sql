-- uses: segmented_customers
SELECT
    strip_accents(segment) AS segment,
    count(*) AS nb_clients,
    round(1000 * nb_clients / (SELECT count(*) FROM segmented_customers)) / 10 AS pct_clients,
    round(10 * sum(total_orders) / nb_clients) / 10 AS avg_orders,
    round(10 * avg(avg_basket_size)) / 10 AS avg_basket,
    round(1000 * avg(reorder_rate)) / 10 AS avg_reorder_rate_pct,
    round(10 * avg(avg_days_between_orders)) / 10 AS avg_days_between_orders,
    round(10 * sum(distinct_departments) / nb_clients) / 10 AS avg_departments
FROM segmented_customers
GROUP BY segmented_customers.segment
