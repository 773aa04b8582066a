-- uses: segmented_customers
SELECT
    segment, total_orders,
    floor(round(20 * reorder_rate, 12))::BIGINT * 5 AS reorder_rate_from_pct,
    count(*) AS nb_clients
FROM segmented_customers
GROUP BY ALL
