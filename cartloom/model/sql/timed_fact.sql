-- uses: fact_order_lines, dim_time
SELECT fact.*, day_name, time_slot
FROM fact_order_lines AS fact
JOIN dim_time
    ON fact.order_dow IS NOT DISTINCT FROM dim_time.order_dow
    AND fact.order_hour_of_day IS NOT DISTINCT FROM dim_time.order_hour_of_day
