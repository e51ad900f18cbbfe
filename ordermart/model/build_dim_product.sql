-- uses: clean_orders
SELECT row_number() OVER (ORDER BY row_no) AS product_key,
       material_code, material_desc, category, category AS product_line, 1 AS is_active
FROM clean_orders
WHERE row_no IN (SELECT min(row_no) FROM clean_orders GROUP BY material_code)
