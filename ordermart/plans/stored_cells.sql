-- Every row of the five stored tables, as a list of its texts and a list of its numbers.
SELECT 'dim_customer' AS table_name,
       [customer_id, customer_name, region, country, sales_segment] AS texts,
       [customer_key]::DOUBLE[] AS numbers
FROM dw_dim_customer
UNION ALL
SELECT 'dim_product', [material_code, material_desc, category, product_line], [product_key, is_active]
FROM dw_dim_product
UNION ALL SELECT 'dim_vendor', [vendor_id, vendor_name], [vendor_key] FROM dw_dim_vendor
UNION ALL SELECT 'dim_plant', [plant_code, plant_name], [plant_key] FROM dw_dim_plant
UNION ALL
SELECT 'fact_sales', [order_id, profit_center, fulfillment_status, currency, sap_batch_id],
       [order_date_key, ship_date_key, customer_key, product_key, vendor_key, plant_key,
        quantity, unit_price_usd, discount_pct, days_to_ship]
FROM dw_fact_sales
