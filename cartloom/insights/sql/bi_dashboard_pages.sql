-- uses: timed_fact, customer_measures
WITH sliced AS (
    FROM timed_fact
    WHERE department IN ('greengrocery', 'creamery', 'freezer', 'bread oven')
        AND time_slot IN ('Apres-midi', 'Soir')
        AND user_id IN (SELECT user_id FROM customer_measures WHERE total_orders BETWEEN 2 AND 100)
),
rates AS (
    SELECT department, day_name, nullif(count(*) FILTER (reordered = 1), 0) / count(reordered) AS rate
    FROM sliced
    GROUP BY ROLLUP (department, day_name)
),
cards AS (
    SELECT count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers, count(*) AS items
    FROM sliced
    HAVING items > 0
),
held AS (SELECT DISTINCT order_id, department FROM sliced)
SELECT visual, labels[1] AS label_1, labels[2] AS label_2, labels[3] AS label_3, amount::DOUBLE AS value
FROM (
    SELECT 'cards', ['nb_commandes'], orders FROM cards
    UNION ALL SELECT 'cards', ['nb_clients_actifs'], buyers FROM cards
    UNION ALL SELECT 'cards', ['taille_panier'], items / orders FROM cards
    UNION ALL SELECT 'cards', ['taux_reachat'], (SELECT rate FROM rates WHERE department IS NULL) FROM cards
    UNION ALL SELECT 'hours', [order_hour_of_day::VARCHAR], count(DISTINCT order_id) FROM sliced GROUP BY ALL
    UNION ALL SELECT 'days', [day_name], count(DISTINCT order_id) FROM sliced GROUP BY ALL
    UNION ALL SELECT 'volume', [department], count(*) FROM sliced GROUP BY ALL
    UNION ALL (
        SELECT 'top_products', [product_name, department, aisle], count(*) FROM sliced
        GROUP BY product_name, department, aisle
        ORDER BY count(*) DESC, product_name, department, aisle LIMIT 20
    )
    UNION ALL SELECT if(day_name IS NULL, 'reorder', 'reorder_by_day'), [department, day_name], rate
        FROM rates WHERE department IS NOT NULL
    UNION ALL SELECT 'co_purchase', [one.department, other.department], count(*)
        FROM held AS one JOIN held AS other USING (order_id) WHERE one.department < other.department GROUP BY ALL
) AS figures(visual, labels, amount)
