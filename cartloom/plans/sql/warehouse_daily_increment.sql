-- uses: resent_files_audit, csv_records, load_orders, load_order_lines, loaded_products
WITH deliveries AS (
    SELECT
        folder, file_path,
        min(landed_at)::DATE AS day,
        file_path NOT IN (SELECT file_path FROM resent_files_audit) AS taken
    FROM raw_order_csv
    GROUP BY folder, file_path
),
taken_files AS (FROM deliveries WHERE taken),
records AS (FROM csv_records JOIN taken_files USING (folder, file_path)),
placed AS (SELECT folder, order_id, day FROM load_orders JOIN taken_files USING (folder, file_path)),
items AS (SELECT folder, order_id, product_id, day FROM load_order_lines JOIN taken_files USING (folder, file_path)),
awaiting AS (
    FROM items LEFT JOIN (SELECT folder, order_id, min(day) AS met FROM placed GROUP BY ALL) USING (folder, order_id)
),
sold AS (
    SELECT folder, greatest(items.day, placed.day) AS day
    FROM items JOIN placed USING (folder, order_id) JOIN loaded_products USING (folder, product_id)
),
days AS (
    SELECT
        folder, day AS landed_date,
        count(*) FILTER (taken) AS files_loaded, count(*) FILTER (NOT taken) AS files_skipped
    FROM deliveries
    GROUP BY ALL
)
SELECT
    *,
    (SELECT count(*) - count(reason) FROM records WHERE folder = days.folder AND day = landed_date) AS rows_loaded,
    (SELECT count(reason) FROM records WHERE folder = days.folder AND day = landed_date) AS rows_rejected,
    (
        SELECT count(*) FROM awaiting
        WHERE folder = days.folder AND day <= landed_date AND (met IS NULL OR met > landed_date)
    ) AS lines_waiting,
    (SELECT count(*) FROM sold WHERE folder = days.folder AND day <= landed_date) AS fact_rows
FROM days
