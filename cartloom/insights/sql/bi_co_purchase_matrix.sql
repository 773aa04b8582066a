-- uses: shared_department_baskets, kpi_by_department
SELECT
    dept_a AS row_department,
    dept_b AS column_department,
    coalesce(shared.co_orders, 0) AS co_orders,
    100 * coalesce(shared.co_orders, 0) / orders AS pct_of_row
FROM (SELECT department AS dept_a, orders, unnest(list(department) OVER ()) AS dept_b FROM kpi_by_department)
LEFT JOIN shared_department_baskets AS shared USING (dept_a, dept_b)
