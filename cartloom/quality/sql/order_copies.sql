SELECT order_id, count(*) AS order_rows
FROM stg_orders
GROUP BY ALL
