-- uses: fact_order_lines
SELECT add_to_cart_order, count(*) AS items, 100 * avg(reordered) AS reorder_rate_pct
FROM fact_order_lines
WHERE add_to_cart_order >= 1
GROUP BY ALL
