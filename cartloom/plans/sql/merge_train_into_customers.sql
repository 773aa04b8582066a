-- uses: customer_measures, fact_order_lines
SELECT
    customer_measures.*,
    CASE WHEN only_new THEN 'inserted' WHEN any_new THEN 'updated' ELSE 'unchanged' END AS change
FROM customer_measures
JOIN (
    SELECT user_id, bool_and(eval_set = 'train') AS only_new, bool_or(eval_set = 'train') AS any_new
    FROM fact_order_lines
    GROUP BY ALL
) AS sources ON sources.user_id IS NOT DISTINCT FROM customer_measures.user_id
