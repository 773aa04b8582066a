SELECT *, 'prior' AS eval_set FROM stg_order_products_prior
UNION ALL BY NAME
SELECT *, 'train' AS eval_set FROM stg_order_products_train
