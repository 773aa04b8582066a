-- uses: timed_fact
SELECT
    department, time_slot,
    (row_number() OVER page)::INT AS rk,
    product_name, aisle,
    count(*) AS nb_articles,
    count(DISTINCT order_id) AS nb_commandes
FROM timed_fact
GROUP BY department, time_slot, product_name, aisle
WINDOW page AS (PARTITION BY department, time_slot ORDER BY count(*) DESC, product_name, aisle)
QUALIFY rk <= 20
