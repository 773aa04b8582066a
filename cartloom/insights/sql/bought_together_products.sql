-- uses: shared_product_baskets, basket_sizes
SELECT
    product_id, partner_id,
    (row_number() OVER strongest)::INT AS rk,
    co_orders,
    co_orders / orders AS confidence,
    confidence * (SELECT count(*) FROM basket_sizes) / partner_orders AS lift
FROM shared_product_baskets
WHERE co_orders >= 20
WINDOW strongest AS (
    PARTITION BY product_id ORDER BY co_orders / partner_orders DESC, co_orders DESC, partner_id
)
QUALIFY rk <= 5
