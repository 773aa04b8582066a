-- uses: fact_order_lines
SELECT
    department,
    count(*) AS checked_items,
    count(*) FILTER (reordered = 1 AND NOT has_history) AS flagged_without_history,
    count(*) FILTER (reordered = 0 AND has_history) AS unflagged_with_history,
    100 * count(*) FILTER ((reordered = 1) = has_history) / count(*) AS agreement_pct
FROM (
    SELECT *, order_number > min(order_number) OVER (PARTITION BY user_id, product_id) AS has_history
    FROM fact_order_lines
)
WHERE user_id IS NOT NULL AND reordered IN (0, 1)
GROUP BY ALL
