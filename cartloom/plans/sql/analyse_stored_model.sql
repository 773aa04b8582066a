-- uses: assortment_product_performance, customer_segments, customer_segment_summary, customer_cohort_retention
-- uses: kpi_global, kpi_by_department, kpi_by_aisle, kpi_top_products, kpi_by_dow, kpi_by_hour
-- uses: kpi_basket_distribution, reorder_by_department, reorder_top_products, reorder_new_vs_loyal_customers
-- uses: reorder_interval_distribution, assortment_long_tail, assortment_by_department_depth
-- uses: assortment_cross_selling, quality_gate
SELECT analysis, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'assortment_product_performance', count(*), sum(unique_buyers) FROM assortment_product_performance
    UNION ALL SELECT 'customer_segments', count(*), sum(total_orders) FROM customer_segments
    UNION ALL SELECT 'customer_segment_summary', count(*), sum(nb_clients) FROM customer_segment_summary
    UNION ALL SELECT 'customer_cohort_retention', count(*), sum(nb_users) FROM customer_cohort_retention
    UNION ALL SELECT 'kpi_global', count(*), sum(total_users) FROM kpi_global
    UNION ALL SELECT 'kpi_by_department', count(*), sum(orders) FROM kpi_by_department
    UNION ALL SELECT 'kpi_by_aisle', count(*), sum(orders) FROM kpi_by_aisle
    UNION ALL SELECT 'kpi_top_products', count(*), sum(unique_buyers) FROM kpi_top_products
    UNION ALL SELECT 'kpi_by_dow', count(*), sum(orders) FROM kpi_by_dow
    UNION ALL SELECT 'kpi_by_hour', count(*), sum(orders) FROM kpi_by_hour
    UNION ALL SELECT 'kpi_basket_distribution', count(*), sum(nb_orders) FROM kpi_basket_distribution
    UNION ALL SELECT 'reorder_by_department', count(*), sum(items) FROM reorder_by_department
    UNION ALL SELECT 'reorder_top_products', count(*), sum(unique_buyers) FROM reorder_top_products
    UNION ALL SELECT 'reorder_new_vs_loyal_customers', count(*), sum(nb_users) FROM reorder_new_vs_loyal_customers
    UNION ALL SELECT 'reorder_interval_distribution', count(*), sum(nb_orders) FROM reorder_interval_distribution
    UNION ALL SELECT 'assortment_long_tail', count(*), sum(total_orders) FROM assortment_long_tail
    UNION ALL SELECT 'assortment_by_department_depth', count(*), sum(nb_products) FROM assortment_by_department_depth
    UNION ALL SELECT 'assortment_cross_selling', count(*), sum(co_orders) FROM assortment_cross_selling
    UNION ALL SELECT 'quality_gate', count(*), sum(violations) FROM quality_gate
) AS controls(analysis, row_count, total)
