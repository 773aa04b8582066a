-- uses: shared_product_baskets
WITH RECURSIVE network AS (FROM shared_product_baskets WHERE co_orders >= 5),
nodes AS (
    SELECT product_id, count(*) AS links, sum(co_orders)::BIGINT AS strength, count(*) OVER () AS all_nodes
    FROM network
    GROUP BY product_id
),
scores AS (
    SELECT 0 AS iteration, product_id, 1 / all_nodes AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, partner_id, 0.15 / all_nodes + 0.85 * sum(score * co_orders / strength)
    FROM scores JOIN nodes USING (product_id) JOIN network USING (product_id)
    WHERE iteration < 20
    GROUP BY iteration, partner_id, all_nodes
)
SELECT product_id, links, strength, score
FROM nodes JOIN scores USING (product_id)
WHERE iteration = 20
