-- uses: csv_records
SELECT
    file_path, line_no, folder,
    fields[1]::BIGINT AS order_id,
    fields[2]::BIGINT AS user_id,
    fields[3] AS eval_set,
    fields[4]::INT AS order_number,
    fields[5]::INT AS order_dow,
    fields[6]::INT AS order_hour_of_day,
    fields[7]::DOUBLE AS days_since_prior_order
FROM csv_records
WHERE dataset = 'orders' AND reason IS NULL
