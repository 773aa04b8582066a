-- uses: offending_rows
SELECT check_name, order_id, product_id, count(*) AS violations
FROM offending_rows
GROUP BY ALL
