-- uses: assortment_pareto_curve
WITH placed AS (SELECT orders, 100 * rk / count(*) OVER () AS rank_pct FROM assortment_pareto_curve)
SELECT
    CASE
        WHEN rank_pct <= 10 THEN 'Top 10% produits'
        WHEN rank_pct <= 30 THEN 'Top 10-30% produits'
        WHEN rank_pct <= 50 THEN 'Top 30-50% produits'
        ELSE 'Longue traîne (50%+)'
    END AS segment,
    count(*) AS nb_products,
    sum(orders)::BIGINT AS total_orders,
    round(1000 * total_orders / (SELECT sum(orders) FROM placed)) / 10 AS pct_orders
FROM placed
GROUP BY segment
