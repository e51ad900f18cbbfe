-- uses: stored_members, build_dim_customer, build_dim_product, build_dim_vendor, build_dim_plant
WITH rebuilt (dimension, natural_id, key) AS (
    SELECT 'customer', customer_id, customer_key FROM build_dim_customer
    UNION ALL SELECT 'product', material_code, product_key FROM build_dim_product
    UNION ALL SELECT 'vendor', vendor_id, vendor_key FROM build_dim_vendor
    UNION ALL SELECT 'plant', plant_code, plant_key FROM build_dim_plant
)
SELECT coalesce(s.dimension, r.dimension) AS dimension,
       coalesce(s.natural_id, r.natural_id) AS natural_id, s.key AS old_key, r.key AS new_key,
       CASE WHEN s.key IS NULL THEN 'added' WHEN r.key IS NULL THEN 'removed'
            WHEN s.key = r.key THEN 'same' ELSE 'renumbered' END AS change
FROM stored_members s
FULL JOIN rebuilt r ON s.dimension = r.dimension AND s.natural_id IS NOT DISTINCT FROM r.natural_id
