-- uses: clean_orders
SELECT row_number() OVER (ORDER BY min(row_no)) AS plant_key,
       plant_code, 'Plant ' || coalesce(plant_code, 'nan') AS plant_name
FROM clean_orders
GROUP BY plant_code
