-- uses: timed_fact
SELECT
    department, day_name, time_slot,
    count(DISTINCT order_id) AS nb_commandes,
    count(DISTINCT user_id) AS nb_clients_actifs,
    count(DISTINCT product_id) AS nb_produits_actifs,
    count(*) AS nb_articles,
    nb_articles / nb_commandes AS taille_panier,
    nullif(count(*) FILTER (reordered = 1), 0) / count(reordered) AS taux_reachat
FROM timed_fact
GROUP BY CUBE (department, day_name, time_slot)
HAVING nb_articles > 0
