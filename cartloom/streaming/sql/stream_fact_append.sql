-- uses: fact_order_lines
FROM fact_order_lines
