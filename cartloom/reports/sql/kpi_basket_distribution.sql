-- uses: basket_sizes
SELECT
    basket_size,
    count(*) AS nb_orders,
    round(10000 * nb_orders / (SELECT count(*) FROM basket_sizes)) / 100 AS pct_orders
FROM basket_sizes
GROUP BY basket_size
