-- uses: shared_product_baskets, basket_sizes
SELECT product_id AS product_a, partner_id AS product_b, co_orders AS co_orders_estimate, baskets
FROM (SELECT *, (SELECT count(*) FROM basket_sizes) AS baskets FROM shared_product_baskets)
WHERE product_id < partner_id AND 200 * co_orders >= baskets
