-- uses: timed_fact
SELECT order_dow, left(day_name, 3) AS day_name, count(*) AS orders
FROM (SELECT DISTINCT order_id, order_dow, day_name FROM timed_fact)
GROUP BY ALL
