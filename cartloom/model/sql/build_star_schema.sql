-- uses: fact_order_lines, dim_product, dim_customer, dim_time
FROM (VALUES
    ('fact_order_lines', (SELECT count(*) FROM fact_order_lines)),
    ('dim_product', (SELECT count(*) FROM dim_product)),
    ('dim_customer', (SELECT count(*) FROM dim_customer)),
    ('dim_time', (SELECT count(*) FROM dim_time))
) AS sizes(table_name, row_count)
