-- uses: sales
SELECT plant_key, year, plant_code, count(*) AS orders, avg(days_to_ship) AS avg_days,
       median(days_to_ship) AS median_days,
       list_sort(list(days_to_ship))[(9 * count(*) + 9) // 10] AS p90_days,
       max(days_to_ship) AS max_days
FROM sales LEFT JOIN dw_dim_plant USING (plant_key)
WHERE fulfillment_status IN ('In Transit', 'Delivered', 'Returned')
GROUP BY plant_key, year, plant_code
