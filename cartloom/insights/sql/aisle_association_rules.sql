-- uses: fact_order_lines, frequent_aisle_sets
WITH counts AS (
    SELECT aisle_ids, orders FROM frequent_aisle_sets
    UNION ALL
    SELECT aisle_id::TEXT, count(DISTINCT order_id) FROM fact_order_lines GROUP BY aisle_id
),
splits AS (
    SELECT
        *,
        array_to_string([id FOR id IN split(aisle_ids, ',') IF id <> singled_out], ',') AS if_aisle_ids
    FROM (SELECT *, unnest(split(aisle_ids, ',')) AS singled_out FROM frequent_aisle_sets)
)
SELECT
    if_aisle_ids,
    singled_out::BIGINT AS then_aisle_id,
    splits.orders,
    support,
    splits.orders / premise.orders AS confidence,
    confidence * splits.orders / (support * conclusion.orders) AS lift
FROM splits
JOIN counts AS premise ON premise.aisle_ids = if_aisle_ids
JOIN counts AS conclusion ON conclusion.aisle_ids = singled_out
WHERE 2 * splits.orders >= premise.orders
