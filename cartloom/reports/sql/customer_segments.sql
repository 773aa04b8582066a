-- uses: segmented_customers
SELECT
    user_id, total_orders, avg_basket_size, reorder_rate, avg_days_between_orders,
    f_score, m_score, r_score, segment
FROM segmented_customers
