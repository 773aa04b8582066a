-- uses: kpi_global, kpi_by_department, named_product_sales, kpi_by_hour, customer_segments
-- uses: customer_segment_summary, cross_selling_pair_share, customer_cohort_retention
SELECT view_name, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'v_kpi_global', count(*), sum(total_lines) FROM kpi_global
    UNION ALL SELECT 'v_dept_performance', count(*), sum(orders) FROM kpi_by_department
    UNION ALL SELECT 'v_top_products', count(*), sum(items_sold)
        FROM (FROM named_product_sales ORDER BY items_sold DESC LIMIT 50)
    UNION ALL SELECT 'v_time_patterns', count(*), sum(orders) FROM kpi_by_hour
    UNION ALL SELECT 'v_customer_segments', count(*), sum(total_orders) FROM customer_segments
    UNION ALL SELECT 'v_segment_summary', count(*), sum(nb_clients) FROM customer_segment_summary
    UNION ALL SELECT 'v_cross_selling', count(*), sum(co_orders) FROM cross_selling_pair_share
    UNION ALL SELECT 'v_retention', count(*), sum(nb_users) FROM customer_cohort_retention
) AS controls(view_name, row_count, total)
