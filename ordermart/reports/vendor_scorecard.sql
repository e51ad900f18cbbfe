-- uses: sales
SELECT vendor_key, vendor_id, vendor_name, count(*) AS orders, sum(revenue) AS net_revenue,
       count(*) FILTER (is_delivered) / count(*) AS fulfillment_rate,
       count(*) FILTER (fulfillment_status = 'Returned') / count(*) AS return_rate,
       avg(days_to_ship) AS avg_days_to_ship
FROM sales LEFT JOIN dw_dim_vendor USING (vendor_key)
WHERE vendor_key IS NOT NULL
GROUP BY vendor_key, vendor_id, vendor_name
