-- uses: timed_fact
SELECT
    order_dow, day_name,
    count(DISTINCT order_id) AS orders,
    count(*) AS items,
    round(10 * items / orders) / 10 AS avg_basket_size
FROM timed_fact
WHERE order_dow IS NOT NULL AND order_hour_of_day IS NOT NULL
GROUP BY order_dow, day_name
