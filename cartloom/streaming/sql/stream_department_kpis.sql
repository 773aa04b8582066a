-- uses: timed_fact
SELECT
    department, time_slot,
    count(*) AS items_sold,
    count(DISTINCT order_id) AS orders,
    round(1000 * sum(reordered) / count(reordered)) / 10 AS reorder_rate_pct
FROM timed_fact
GROUP BY ALL
