-- uses: dim_product, dim_customer, dim_time, kpi_by_department, kpi_by_aisle, kpi_top_products, kpi_by_dow
-- uses: kpi_by_hour, reorder_by_department, reorder_top_products, customer_segment_summary
-- uses: assortment_long_tail, assortment_cross_selling
FROM (VALUES
    ('dim_product', (SELECT count(*) FROM dim_product),
        'product_id,product_name,aisle,department,aisle_id,department_id'),
    ('dim_customer', (SELECT count(*) FROM dim_customer),
        'user_id,total_orders,total_items,avg_basket_size,max_order_number,avg_days_between_orders,'
        || 'reorder_rate,distinct_departments'),
    ('dim_time', (SELECT count(*) FROM dim_time),
        'order_dow,order_hour_of_day,day_name,time_slot'),
    ('kpi_by_department', (SELECT count(*) FROM kpi_by_department),
        'department,orders,items_sold,share_of_items_pct,reorder_rate_pct,distinct_products,'
        || 'items_per_product'),
    ('kpi_by_aisle', (SELECT count(*) FROM kpi_by_aisle),
        'department,aisle,orders,items_sold,reorder_rate_pct,distinct_products'),
    ('kpi_top_products', (SELECT count(*) FROM kpi_top_products),
        'product_name,department,aisle,orders,items_sold,reorder_rate_pct,unique_buyers'),
    ('kpi_by_dow', (SELECT count(*) FROM kpi_by_dow),
        'order_dow,day_name,orders,items,avg_basket_size'),
    ('kpi_by_hour', (SELECT count(*) FROM kpi_by_hour),
        'order_hour_of_day,time_slot,orders,items,avg_basket_size'),
    ('reorder_by_department', (SELECT count(*) FROM reorder_by_department),
        'department,items,reorder_rate_pct,loyal_items_pct'),
    ('reorder_top_products', (SELECT count(*) FROM reorder_top_products),
        'product_name,department,aisle,nb_appearances,nb_reorders,reorder_rate_pct,unique_buyers'),
    ('customer_segment_summary', (SELECT count(*) FROM customer_segment_summary),
        'segment,nb_clients,pct_clients,avg_orders,avg_basket,avg_reorder_rate_pct,'
        || 'avg_days_between_orders,avg_departments'),
    ('assortment_long_tail', (SELECT count(*) FROM assortment_long_tail),
        'segment,nb_products,total_orders,pct_orders'),
    ('assortment_cross_selling', (SELECT count(*) FROM assortment_cross_selling),
        'dept_a,dept_b,co_orders,pct_baskets')
) AS manifest(export_name, row_count, header)
