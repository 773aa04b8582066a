-- uses: landed_lines, csv_layouts
-- All six datasets of every folder, with their number of files.
SELECT folder, dataset, count(DISTINCT file_path) AS files
FROM (
    SELECT folder, unnest((SELECT list(dataset) FROM csv_layouts)) AS dataset
    FROM (SELECT DISTINCT folder FROM landed_lines)
)
LEFT JOIN landed_lines USING (folder, dataset)
GROUP BY ALL
