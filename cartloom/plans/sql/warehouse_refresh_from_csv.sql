-- uses: folder_figures
SELECT
    folder, fact_rows, product_rows, customer_rows, time_rows,
    repeated_orders AS orders_grain_unique,
    without_name AS no_orphan_products,
    bad_flags AS reordered_binary,
    bad_hours AS hour_range,
    bad_days AS dow_range,
    without_aisle AS products_no_orphan_aisle
FROM folder_figures
WHERE rules = 'tolerant'
