-- uses: timed_fact, quality_gate, kpi_by_department, assortment_long_tail, customer_cohort_retention
SELECT
    count(DISTINCT order_id) AS nb_orders,
    count(DISTINCT user_id) AS nb_customers,
    (SELECT count(*) FROM stg_products) AS nb_products,
    (SELECT count(*) FROM timed_fact) AS nb_lines,
    (SELECT count(*) FROM quality_gate WHERE statut = 'OK')::INT AS checks_passed,
    (SELECT department FROM kpi_by_department ORDER BY items_sold DESC, department LIMIT 1) AS top_department,
    (
        SELECT order_hour_of_day FROM timed_fact WHERE order_hour_of_day IS NOT NULL
        GROUP BY order_hour_of_day ORDER BY count(DISTINCT order_id) DESC, order_hour_of_day LIMIT 1
    ) AS peak_hour,
    (
        SELECT left(day_name, 3) FROM timed_fact WHERE order_dow IS NOT NULL
        GROUP BY order_dow, day_name ORDER BY count(DISTINCT order_id) DESC, order_dow LIMIT 1
    ) AS peak_day,
    (SELECT pct_orders FROM assortment_long_tail WHERE segment = 'Top 10% produits') AS top_decile_pct,
    100 * coalesce((SELECT nb_users FROM customer_cohort_retention WHERE commande_n = 1), 0)
        / nullif(count(DISTINCT user_id), 0) AS second_order_pct
FROM stg_orders
