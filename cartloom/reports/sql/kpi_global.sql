-- uses: fact_order_lines
SELECT
    count(DISTINCT user_id) AS total_users,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_lines,
    round(10 * total_lines / nullif(total_orders, 0)) / 10 AS avg_basket_size,
    round(1000 * sum(reordered) / count(reordered)) / 10 AS global_reorder_rate_pct,
    round(10 * sum(days_since_prior_order) / count(days_since_prior_order)) / 10 AS avg_days_between_orders
FROM fact_order_lines
