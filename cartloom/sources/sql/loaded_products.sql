-- uses: load_catalog
SELECT products.folder, products.entity_id AS product_id, departments.name AS department
FROM load_catalog AS products
JOIN load_catalog AS aisles
    ON (aisles.folder, aisles.dataset, aisles.entity_id) = (products.folder, 'aisles', products.aisle_id)
JOIN load_catalog AS departments
    ON (departments.folder, departments.dataset, departments.entity_id)
        = (products.folder, 'departments', products.department_id)
WHERE products.dataset = 'products'
