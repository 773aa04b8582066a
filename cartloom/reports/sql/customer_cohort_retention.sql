-- uses: retention_by_cohort
SELECT *, round(1000 * nb_users / arg_min(nb_users, commande_n) OVER ()) / 10 AS retention_pct
FROM (SELECT commande_n, sum(nb_users)::BIGINT AS nb_users FROM retention_by_cohort GROUP BY ALL)
