-- uses: fact_order_lines, basket_sizes
SELECT
    user_id,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_items,
    sum(basket_size) / count(*) AS avg_basket_size,
    max(order_number) AS max_order_number,
    sum(days_since_prior_order) / count(days_since_prior_order) AS avg_days_between_orders,
    sum(reordered) / count(reordered) AS reorder_rate,
    count(DISTINCT department_id) AS distinct_departments
FROM fact_order_lines JOIN basket_sizes USING (order_id)
GROUP BY ALL
