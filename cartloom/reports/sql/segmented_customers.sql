-- uses: customer_measures
SELECT
    *,
    CASE
        WHEN f_score = 1 AND m_score = 1 THEN 'Champions'
        WHEN greatest(f_score, m_score, r_score) <= 2 THEN 'Clients fidèles'
        WHEN f_score = 1 AND m_score >= 3 THEN 'Acheteurs fréquents peu engagés'
        WHEN f_score >= 3 AND m_score = 1 THEN 'Gros paniers occasionnels'
        WHEN f_score >= 3 AND r_score >= 3 THEN 'Clients à risque'
        ELSE 'Clients réguliers'
    END AS segment
FROM (
    SELECT
        *,
        (ntile(4) OVER (ORDER BY total_orders DESC, user_id))::INT AS f_score,
        (ntile(4) OVER (ORDER BY reorder_rate DESC, user_id))::INT AS m_score,
        (ntile(4) OVER (ORDER BY avg_days_between_orders, user_id))::INT AS r_score
    FROM customer_measures
)
