-- uses: fact_order_lines
SELECT order_hour_of_day, count(*) AS orders
FROM (SELECT DISTINCT order_id, order_hour_of_day FROM fact_order_lines)
GROUP BY ALL
