-- The keys and natural ids of all four stored dimensions.
SELECT 'customer' AS dimension, customer_id AS natural_id, customer_key AS key FROM dw_dim_customer
UNION ALL SELECT 'product', material_code, product_key FROM dw_dim_product
UNION ALL SELECT 'vendor', vendor_id, vendor_key FROM dw_dim_vendor
UNION ALL SELECT 'plant', plant_code, plant_key FROM dw_dim_plant
