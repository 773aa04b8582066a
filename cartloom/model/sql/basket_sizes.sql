-- uses: fact_order_lines
SELECT order_id, count(*) AS basket_size
FROM fact_order_lines
GROUP BY ALL
