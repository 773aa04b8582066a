-- uses: csv_records
SELECT file_path, line_no, folder, dataset, reason, line
FROM csv_records
WHERE reason IS NOT NULL
