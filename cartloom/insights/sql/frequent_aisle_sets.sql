-- uses: fact_order_lines, basket_sizes
WITH RECURSIVE held AS (SELECT DISTINCT order_id, aisle_id FROM fact_order_lines),
occurrences AS (
    SELECT order_id, [aisle_id] AS aisles FROM held
    UNION ALL
    SELECT order_id, list_append(aisles, aisle_id)
    FROM occurrences JOIN held USING (order_id)
    WHERE aisle_id > aisles[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY aisles, aisle_id) >= (SELECT count(*) FROM basket_sizes)
)
SELECT
    array_to_string(aisles, ',') AS aisle_ids,
    len(aisles)::INT AS set_size,
    count(*) AS orders,
    orders / (SELECT count(*) FROM basket_sizes) AS support
FROM occurrences
WHERE len(aisles) > 1
GROUP BY aisles
