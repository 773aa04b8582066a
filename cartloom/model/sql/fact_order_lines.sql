-- uses: order_lines, dim_product
FROM order_lines
JOIN (SELECT * EXCLUDE (eval_set) FROM stg_orders) USING (order_id)
JOIN dim_product USING (product_id)
