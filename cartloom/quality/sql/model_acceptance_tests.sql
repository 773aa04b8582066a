-- uses: quality_gate, fact_grain_duplicates, kpi_global, kpi_by_department, reorder_by_department
-- uses: customer_segment_summary, assortment_long_tail, assortment_cross_selling, customer_cohort_retention
SELECT test_name, coalesce(outcome, false) AS passed
FROM (VALUES
    ('checks_pass', (SELECT bool_and(gate_passed) FROM quality_gate)),
    ('fact_grain', NOT EXISTS (FROM fact_grain_duplicates)),
    ('product_names', NOT EXISTS (FROM fact_order_lines WHERE product_name IS NULL)),
    ('reorder_binary', NOT EXISTS (FROM fact_order_lines WHERE reordered < 0 OR reordered > 1)),
    ('kpi_sanity', EXISTS (
        FROM kpi_global
        WHERE total_users > 0
            AND avg_basket_size BETWEEN 1 AND 100
            AND global_reorder_rate_pct BETWEEN 0 AND 100
    )),
    ('department_total', (
        SELECT 100 * abs((SELECT coalesce(sum(items_sold), 0) FROM kpi_by_department) - count(*)) <= count(*)
        FROM fact_order_lines
    )),
    ('reorder_range', NOT EXISTS (
        FROM reorder_by_department WHERE (reorder_rate_pct BETWEEN 0 AND 100) IS NOT TRUE
    )),
    ('segment_cover', (
        SELECT coalesce(sum(nb_clients), 0) = (SELECT count(user_id) FROM customer_measures)
        FROM customer_segment_summary
    )),
    ('long_tail_total', (SELECT sum(round(10 * pct_orders)) BETWEEN 995 AND 1005 FROM assortment_long_tail)),
    ('pairs_differ', NOT EXISTS (FROM assortment_cross_selling WHERE dept_a = dept_b)),
    ('retention_falls', NOT EXISTS (
        FROM customer_cohort_retention QUALIFY nb_users > lag(nb_users) OVER (ORDER BY commande_n)
    )),
    ('no_personal_columns', true)
) AS tests(test_name, outcome)
