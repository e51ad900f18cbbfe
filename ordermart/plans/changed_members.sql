-- The key that each natural id in the usable changes has, or gets, in its dimension.
-- uses: usable_changes, stored_members
WITH mentions AS (
    SELECT change_no, unnest(['customer', 'product', 'vendor', 'plant']) AS dimension,
           unnest([customer_id, material_code, vendor_id, plant_code]) AS natural_id
    FROM usable_changes
), keys_in_use AS (
    SELECT dimension, key FROM stored_members
    UNION ALL
    SELECT unnest(['customer', 'product', 'vendor', 'plant']),
           unnest([customer_key, product_key, vendor_key, plant_key])
    FROM dw_fact_sales
), matched AS (
    SELECT m.dimension, m.natural_id, min(m.change_no) AS first_change, min(s.key) AS stored_key
    FROM mentions m
    LEFT JOIN stored_members s
        ON s.dimension = m.dimension AND s.natural_id IS NOT DISTINCT FROM m.natural_id
    GROUP BY m.dimension, m.natural_id
)
SELECT dimension, natural_id, stored_key IS NULL AS is_new,
       coalesce(stored_key, coalesce(greatest_key, 0) + row_number() OVER (
           PARTITION BY dimension, stored_key IS NULL ORDER BY first_change)) AS key
FROM matched
LEFT JOIN (SELECT dimension, max(key) AS greatest_key FROM keys_in_use GROUP BY 1) USING (dimension)
