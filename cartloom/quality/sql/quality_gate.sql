-- uses: offending_rows
WITH counted AS (
    SELECT checks.check_name, count(offending_rows.check_name) AS violations
    FROM unnest([
        'orders_grain_unique', 'order_hour_range', 'order_dow_range',
        'fact_lines_no_orphan_orders', 'fact_lines_no_orphan_products',
        'add_to_cart_order_positive', 'reordered_binary',
        'products_no_orphan_aisle', 'products_no_orphan_dept'
    ]) AS checks(check_name)
    LEFT JOIN offending_rows ON offending_rows.check_name = checks.check_name
    GROUP BY ALL
)
SELECT *, if(violations = 0, 'OK', 'ECHEC') AS statut, max(violations) OVER () = 0 AS gate_passed
FROM counted
