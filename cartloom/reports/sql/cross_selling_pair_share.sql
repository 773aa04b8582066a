-- uses: shared_department_baskets
SELECT *, round(10000 * co_orders / sum(co_orders) OVER ()) / 100 AS pct_paniers
FROM shared_department_baskets
WHERE dept_a < dept_b AND co_orders >= 1000
ORDER BY co_orders DESC, dept_a, dept_b
LIMIT 20
