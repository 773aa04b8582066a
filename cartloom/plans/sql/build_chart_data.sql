-- uses: kpi_by_department, kpi_by_hour, kpi_by_dow, kpi_basket_distribution, reorder_by_department
-- uses: assortment_long_tail, customer_segment_summary, customer_cohort_retention, assortment_cross_selling
SELECT chart, place::INT AS position, label, value
FROM (
    SELECT 'departments', row_number() OVER (ORDER BY items_sold DESC, department) AS place,
        department, items_sold / 1000
    FROM kpi_by_department
    QUALIFY place <= 12
    UNION ALL
    SELECT 'hours', row_number() OVER (ORDER BY order_hour_of_day), order_hour_of_day::TEXT, orders / 1000
    FROM kpi_by_hour
    UNION ALL
    SELECT 'days', row_number() OVER (ORDER BY day_name = 'Dimanche', day_name = 'Samedi', order_dow),
        day_name, orders / 1000
    FROM kpi_by_dow
    UNION ALL
    SELECT 'baskets', row_number() OVER (ORDER BY basket_size) AS place, basket_size::TEXT, pct_orders
    FROM kpi_basket_distribution
    QUALIFY place <= 20
    UNION ALL
    SELECT 'reorder', row_number() OVER (ORDER BY reorder_rate_pct, department), department, reorder_rate_pct
    FROM reorder_by_department
    UNION ALL
    SELECT 'long_tail', row_number() OVER (ORDER BY segment NOT LIKE 'Top%', segment), segment, pct_orders
    FROM assortment_long_tail
    UNION ALL
    SELECT 'segments', row_number() OVER (ORDER BY nb_clients DESC, segment), segment, nb_clients
    FROM customer_segment_summary
    UNION ALL
    SELECT 'retention', row_number() OVER (ORDER BY commande_n), commande_n::TEXT, retention_pct
    FROM customer_cohort_retention
    UNION ALL
    SELECT 'pairs', row_number() OVER (ORDER BY co_orders DESC, dept_a, dept_b) AS place,
        dept_a || ' + ' || dept_b, pct_baskets
    FROM assortment_cross_selling
    QUALIFY place <= 10
) AS points(chart, place, label, value)
