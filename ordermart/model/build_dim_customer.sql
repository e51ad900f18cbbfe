-- uses: clean_orders
SELECT row_number() OVER (ORDER BY row_no) AS customer_key,
       customer_id, customer_name, region, country, sales_segment
FROM clean_orders
WHERE row_no IN (SELECT min(row_no) FROM clean_orders GROUP BY customer_id)
