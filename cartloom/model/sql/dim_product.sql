SELECT product_id, product_name, aisle, department, aisle_id, department_id
FROM stg_products NATURAL JOIN stg_aisles NATURAL JOIN stg_departments
