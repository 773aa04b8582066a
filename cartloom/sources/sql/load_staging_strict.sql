-- uses: csv_records, folder_datasets
WITH examined AS (
    SELECT
        folder, dataset, files,
        count(line) AS records,
        coalesce(sum(len(texts) - list_count(texts)), 0) AS blanks,
        min({'file': file_path, 'number': line_no}) FILTER (NOT well_formed) AS first_bad
    FROM folder_datasets LEFT JOIN csv_records USING (folder, dataset)
    GROUP BY ALL
)
SELECT
    folder, dataset,
    CASE WHEN files = 0 THEN 'missing' WHEN first_bad IS NULL THEN 'loaded' ELSE 'failed' END AS status,
    if(first_bad IS NULL, records, 0) AS rows_loaded,
    if(first_bad IS NULL, blanks, 0)::BIGINT AS null_fields,
    first_bad.file AS bad_file,
    first_bad.number AS bad_line_no
FROM examined
