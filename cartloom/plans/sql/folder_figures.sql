-- uses: csv_records
-- Table sizes and violations of every folder, under the strict and under the tolerant load.
WITH loaded AS (
    SELECT folder, 'strict' AS rules, dataset, texts AS fields FROM csv_records WHERE well_formed
    UNION ALL
    SELECT folder, 'tolerant', dataset, fields FROM csv_records WHERE reason IS NULL
),
typed AS (SELECT *, [try_cast(field AS BIGINT) FOR field IN fields] AS numbers FROM loaded),
placed AS (
    SELECT folder, rules, numbers[1] AS order_id, numbers[2] AS user_id, numbers[5] AS dow, numbers[6] AS hour
    FROM typed WHERE dataset = 'orders'
),
items AS (
    SELECT
        folder, rules,
        numbers[1] AS order_id, numbers[2] AS product_id, numbers[3] AS place, numbers[4] AS flag
    FROM typed WHERE starts_with(dataset, 'order_products__')
),
products AS (
    SELECT
        folder, rules,
        numbers[1] AS product_id, fields[2] AS name, numbers[3] AS aisle_id, numbers[4] AS department_id
    FROM typed WHERE dataset = 'products'
),
aisles AS (
    SELECT folder, rules, numbers[1] AS aisle_id, fields[2] AS aisle FROM typed WHERE dataset = 'aisles'
),
departments AS (
    SELECT folder, rules, numbers[1] AS department_id, fields[2] AS department
    FROM typed WHERE dataset = 'departments'
),
listed AS (FROM products NATURAL JOIN aisles NATURAL JOIN departments),
fact AS (FROM items NATURAL JOIN placed NATURAL JOIN listed),
figures AS (
    SELECT
        folder, rules,
        count(DISTINCT (dow, hour)) AS time_rows,
        count(*) - count(DISTINCT order_id) AS repeated_orders,
        count(*) FILTER (hour < 0 OR hour > 23) AS bad_hours,
        count(*) FILTER (dow < 0 OR dow > 6) AS bad_days
    FROM placed GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        folder, rules,
        count(*) AS fact_rows,
        count(DISTINCT [user_id]) AS customer_rows,
        count(*) - count(user_id) AS without_user,
        count(*) - count(name) AS without_name,
        count(*) FILTER (place < 1) AS bad_places,
        count(*) FILTER (flag < 0 OR flag > 1) AS bad_flags
    FROM fact GROUP BY ALL
    UNION ALL BY NAME
    SELECT folder, rules, count(*) AS product_rows FROM listed GROUP BY ALL
    UNION ALL BY NAME
    SELECT folder, rules, count(*) AS without_aisle
    FROM products ANTI JOIN aisles USING (folder, rules, aisle_id) GROUP BY ALL
    UNION ALL BY NAME
    SELECT folder, rules, count(*) AS without_department
    FROM products ANTI JOIN departments USING (folder, rules, department_id) GROUP BY ALL
    UNION ALL BY NAME
    SELECT DISTINCT folder, unnest(['strict', 'tolerant']) AS rules FROM landed_lines
)
SELECT folder, rules, coalesce(max(COLUMNS(* EXCLUDE (folder, rules))), 0)
FROM figures
GROUP BY folder, rules
