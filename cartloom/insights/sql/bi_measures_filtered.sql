-- uses: timed_fact, customer_measures, basket_sizes
WITH ranges AS (SELECT aisle, count(DISTINCT product_id) AS sold FROM timed_fact GROUP BY ALL)
SELECT
    aisle,
    count(DISTINCT order_id) AS nb_commandes,
    count(*) AS nb_articles,
    nb_articles / nb_commandes AS taille_panier,
    count(DISTINCT user_id) AS nb_clients_actifs,
    nullif(count(*) FILTER (reordered = 1), 0) / count(reordered) AS taux_reachat,
    printf('%.1f%%', round(1000 * nullif(count(*) FILTER (reordered = 1), 0) / count(reordered)) / 10)
        AS taux_reachat_fmt,
    count(DISTINCT product_id) AS nb_produits_actifs,
    max(sold) AS nb_produits_par_rayon,
    nb_commandes / (SELECT count(*) FROM basket_sizes) AS part_commandes,
    count(DISTINCT (user_id, order_id)) / nb_clients_actifs AS commandes_par_client
FROM timed_fact JOIN ranges USING (aisle) JOIN customer_measures USING (user_id)
WHERE department IN ('greengrocery', 'creamery') AND time_slot = 'Matin' AND total_orders BETWEEN 6 AND 50
GROUP BY aisle
