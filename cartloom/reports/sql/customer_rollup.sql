-- uses: customer_measures
SELECT count(*) AS nb_customers, avg(reorder_rate) AS avg_reorder_rate
FROM customer_measures
