-- uses: csv_records
SELECT
    file_path, line_no, folder, dataset,
    fields[1]::BIGINT AS entity_id,
    fields[2] AS name,
    fields[3]::BIGINT AS aisle_id,
    fields[4]::BIGINT AS department_id
FROM csv_records
WHERE dataset IN ('products', 'aisles', 'departments') AND reason IS NULL
