-- uses: fact_order_lines
SELECT
    order_number,
    count(DISTINCT user_id) AS customers,
    count(DISTINCT order_id) AS orders,
    count(*) AS items,
    items / orders AS avg_basket_size,
    100 * avg(reordered) AS reorder_rate_pct,
    100 * sum(sum(reordered)) OVER so_far / sum(count(reordered)) OVER so_far AS cum_reorder_rate_pct
FROM fact_order_lines
GROUP BY order_number
WINDOW so_far AS (ORDER BY order_number)
