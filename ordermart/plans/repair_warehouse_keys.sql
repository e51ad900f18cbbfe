-- uses: stored_members
WITH used AS (
    SELECT order_id, unnest(['customer', 'product', 'vendor', 'plant']) AS dimension,
           unnest([customer_key, product_key, vendor_key, plant_key]) AS key
    FROM dw_fact_sales
), survivors AS (
    SELECT dimension, key, min(key) OVER (PARTITION BY dimension, natural_id) AS survivor FROM stored_members
), unknown_members AS (
    SELECT dimension, coalesce(min(key) FILTER (is_unknown), max(key) + 1, 1) AS unknown_key
    FROM (SELECT dimension, key, natural_id IS NULL AS is_unknown FROM stored_members
          UNION ALL SELECT dimension, key, false FROM used)
    GROUP BY 1
), repaired AS (
    SELECT *, coalesce(survivor, unknown_key) AS new_key
    FROM used LEFT JOIN survivors USING (dimension, key) JOIN unknown_members USING (dimension)
)
SELECT order_id,
       max(new_key) FILTER (dimension = 'customer') AS customer_key,
       max(new_key) FILTER (dimension = 'product') AS product_key,
       max(new_key) FILTER (dimension = 'vendor') AS vendor_key,
       max(new_key) FILTER (dimension = 'plant') AS plant_key,
       (count(*) FILTER (new_key IS DISTINCT FROM key))::INTEGER AS repaired_keys
FROM repaired
GROUP BY order_id
