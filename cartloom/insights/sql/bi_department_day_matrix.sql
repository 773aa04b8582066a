-- uses: fact_order_lines
SELECT
    department,
    nullif(avg(again) FILTER (order_dow = 0), 0) AS dimanche,
    nullif(avg(again) FILTER (order_dow = 1), 0) AS lundi,
    nullif(avg(again) FILTER (order_dow = 2), 0) AS mardi,
    nullif(avg(again) FILTER (order_dow = 3), 0) AS mercredi,
    nullif(avg(again) FILTER (order_dow = 4), 0) AS jeudi,
    nullif(avg(again) FILTER (order_dow = 5), 0) AS vendredi,
    nullif(avg(again) FILTER (order_dow = 6), 0) AS samedi,
    nullif(avg(again), 0) AS all_days
FROM (SELECT *, (reordered = 1)::INT AS again FROM fact_order_lines)
GROUP BY ALL
