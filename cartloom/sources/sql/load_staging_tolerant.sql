-- uses: csv_records, folder_datasets
SELECT
    folder, dataset, files,
    count(line) AS records,
    count(line) - count(reason) AS rows_loaded,
    count(reason) AS rows_rejected
FROM folder_datasets LEFT JOIN csv_records USING (folder, dataset)
GROUP BY ALL
