-- uses: csv_records
SELECT
    landed.folder, dataset,
    date_trunc('hour', landed.landed_at) AS landed_hour,
    count(DISTINCT file_path) AS files,
    count(records.line) - count(reason) AS rows_loaded,
    count(reason) AS rows_rejected
FROM raw_order_csv AS landed LEFT JOIN csv_records AS records USING (dataset, file_path, line_no)
GROUP BY ALL
