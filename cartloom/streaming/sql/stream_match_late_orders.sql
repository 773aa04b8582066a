-- uses: load_orders, load_order_lines
WITH arrivals AS (SELECT file_path, line_no, landed_at FROM raw_order_csv),
placed AS MATERIALIZED (FROM load_orders NATURAL JOIN arrivals),
items AS MATERIALIZED (FROM load_order_lines NATURAL JOIN arrivals)
SELECT
    items.file_path, items.line_no,
    placed.file_path AS order_file,
    placed.line_no AS order_line_no,
    items.order_id, product_id, user_id
FROM items
LEFT JOIN placed
    ON items.folder = placed.folder
    AND items.order_id = placed.order_id
    AND placed.landed_at BETWEEN items.landed_at - INTERVAL 24 HOURS AND items.landed_at + INTERVAL 24 HOURS
