FROM raw_order_csv
UNION ALL BY NAME
FROM raw_catalog_csv
