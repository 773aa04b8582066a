-- uses: fact_order_lines, segmented_customers
WITH earlier_scores AS (
    SELECT
        user_id,
        ntile(4) OVER (ORDER BY count(DISTINCT order_id) DESC, user_id) AS f_score,
        ntile(4) OVER (ORDER BY sum(reordered) / count(reordered) DESC, user_id) AS m_score,
        ntile(4) OVER (ORDER BY sum(gap) / count(gap), user_id) AS r_score
    FROM (SELECT *, days_since_prior_order AS gap FROM fact_order_lines WHERE eval_set = 'prior')
    GROUP BY user_id
),
earlier AS (
    SELECT
        user_id,
        CASE
            WHEN f_score = 1 AND m_score = 1 THEN 'Champions'
            WHEN greatest(f_score, m_score, r_score) <= 2 THEN 'Clients fidèles'
            WHEN f_score = 1 AND m_score >= 3 THEN 'Acheteurs fréquents peu engagés'
            WHEN f_score >= 3 AND m_score = 1 THEN 'Gros paniers occasionnels'
            WHEN f_score >= 3 AND r_score >= 3 THEN 'Clients à risque'
            ELSE 'Clients réguliers'
        END AS segment
    FROM earlier_scores
),
moves AS (
    SELECT earlier.segment AS segment_before, later.segment AS segment_after, count(*) AS nb_clients
    FROM segmented_customers AS later
    LEFT JOIN earlier ON earlier.user_id IS NOT DISTINCT FROM later.user_id
    GROUP BY ALL
)
SELECT *, 100 * nb_clients / sum(nb_clients) OVER (PARTITION BY segment_before) AS pct_of_before
FROM moves
