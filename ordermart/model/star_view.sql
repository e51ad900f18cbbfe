-- uses: sales
SELECT order_id, order_date, year, quarter_name, month(order_date)::INTEGER AS month,
       customer_id, customer_name, region, country, sales_segment,
       material_code, material_desc, category, product_line,
       vendor_id, vendor_name, plant_code, plant_name,
       fulfillment_status, quantity, days_to_ship, revenue AS net_revenue
FROM sales
LEFT JOIN dw_dim_customer USING (customer_key)
LEFT JOIN dw_dim_product USING (product_key)
LEFT JOIN dw_dim_vendor USING (vendor_key)
LEFT JOIN dw_dim_plant USING (plant_key)
