-- uses: fact_order_lines
WITH held AS (SELECT DISTINCT order_id, department FROM fact_order_lines)
SELECT one.department AS dept_a, other.department AS dept_b, count(*) AS co_orders
FROM held AS one JOIN held AS other USING (order_id)
GROUP BY ALL
