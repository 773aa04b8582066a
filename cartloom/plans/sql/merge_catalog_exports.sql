-- uses: load_catalog
WITH listings AS (
    SELECT entity_id AS product_id, folder, struct_pack(name, aisle_id, department_id) AS listing
    FROM load_catalog
    WHERE dataset = 'products'
    QUALIFY row_number() OVER (PARTITION BY entity_id, folder ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT
    product_id,
    arg_max(listing.name, folder) AS product_name,
    arg_max(listing.aisle_id, folder) AS aisle_id,
    arg_max(listing.department_id, folder) AS department_id,
    min(folder) AS first_folder,
    max(folder) AS last_folder,
    (count(*) FILTER (listing <> previous))::INT AS changes,
    max(folder) = (SELECT max(folder) FROM listings) AS is_listed
FROM (SELECT *, lag(listing) OVER (PARTITION BY product_id ORDER BY folder) AS previous FROM listings)
GROUP BY product_id
