-- uses: named_product_sales, kpi_global
SELECT
    product_name, department, aisle, unique_buyers,
    orders AS total_orders,
    items_sold AS total_items,
    reorder_rate_pct,
    round(10000 * unique_buyers / (SELECT nullif(total_users, 0) FROM kpi_global)) / 100 AS penetration_pct,
    round(100 * orders / nullif(unique_buyers, 0)) / 100 AS orders_per_buyer
FROM named_product_sales
WHERE orders >= 20
