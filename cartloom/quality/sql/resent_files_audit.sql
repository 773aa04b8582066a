-- uses: landed_lines
WITH contents AS (
    SELECT
        folder, dataset, file_path,
        min(landed_at) AS landed_at,
        count(*) AS records,
        string_agg(line_no || ':' || line, chr(10) ORDER BY line_no) AS content
    FROM landed_lines
    WHERE line_no <> 1 AND line <> ''
    GROUP BY ALL
)
SELECT
    folder, dataset, file_path, landed_at,
    first(file_path) OVER (PARTITION BY folder, dataset, content ORDER BY landed_at, file_path) AS original_file,
    records
FROM contents
QUALIFY file_path <> original_file
