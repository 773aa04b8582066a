-- uses: shared_product_baskets
WITH RECURSIVE strong AS (
    FROM shared_product_baskets
    WHERE co_orders >= 5 AND 100 * co_orders >= 15 * greatest(orders, partner_orders)
),
reached AS (
    SELECT DISTINCT product_id, product_id AS origin FROM strong
    UNION
    SELECT partner_id, origin FROM reached JOIN strong USING (product_id) WHERE origin < partner_id
)
SELECT product_id, bundle_id, count(*) OVER (PARTITION BY bundle_id) AS bundle_size, links
FROM (SELECT product_id, min(origin) AS bundle_id FROM reached GROUP BY ALL)
JOIN (SELECT product_id, count(*) AS links FROM strong GROUP BY ALL) USING (product_id)
