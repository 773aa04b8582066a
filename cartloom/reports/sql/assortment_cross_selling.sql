-- uses: shared_department_baskets, basket_sizes
SELECT *, round(10000 * co_orders / (SELECT count(*) FROM basket_sizes)) / 100 AS pct_baskets
FROM shared_department_baskets
WHERE dept_a < dept_b AND co_orders >= 100
ORDER BY co_orders DESC, dept_a, dept_b
LIMIT 15
