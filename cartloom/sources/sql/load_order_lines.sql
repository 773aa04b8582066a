-- uses: csv_records
SELECT
    file_path, line_no, folder,
    fields[1]::BIGINT AS order_id,
    fields[2]::BIGINT AS product_id,
    fields[3]::INT AS add_to_cart_order,
    fields[4]::INT AS reordered,
    split_part(dataset, '__', 2) AS eval_set
FROM csv_records
WHERE starts_with(dataset, 'order_products__') AND reason IS NULL
