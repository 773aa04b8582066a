-- uses: shared_department_baskets
FROM shared_department_baskets
WHERE dept_a < dept_b
