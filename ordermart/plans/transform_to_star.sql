-- uses: build_dim_customer, build_dim_product, build_dim_vendor, build_dim_plant
SELECT order_id, strftime(document_date, '%Y%m%d')::INTEGER AS order_date_key,
       strftime(ship_date, '%Y%m%d')::INTEGER AS ship_date_key,
       customer_key, product_key, vendor_key, plant_key, profit_center, fulfillment_status,
       currency, quantity, unit_price_usd, discount_pct, days_to_ship, sap_batch_id
FROM clean_orders o
JOIN build_dim_customer c ON c.customer_id IS NOT DISTINCT FROM o.customer_id
JOIN build_dim_product m ON m.material_code IS NOT DISTINCT FROM o.material_code
JOIN build_dim_vendor v ON v.vendor_id IS NOT DISTINCT FROM o.vendor_id
JOIN build_dim_plant p ON p.plant_code IS NOT DISTINCT FROM o.plant_code
