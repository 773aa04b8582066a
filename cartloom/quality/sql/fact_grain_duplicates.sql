-- uses: fact_order_lines, order_copies
SELECT order_id, product_id, eval_set, count(*) // order_rows AS line_rows, order_rows, count(*) AS fact_rows
FROM fact_order_lines JOIN order_copies USING (order_id)
GROUP BY order_id, product_id, eval_set, order_rows
HAVING fact_rows > 1
