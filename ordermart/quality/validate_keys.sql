-- uses: stored_members
WITH foreign_keys AS (
    SELECT unnest(['customer', 'product', 'vendor', 'plant']) AS dimension,
           unnest([customer_key, product_key, vendor_key, plant_key]) AS key
    FROM dw_fact_sales
), cells (table_name, column_name, kind, value, orphan) AS (
    SELECT 'dw_fact_sales', 'order_id', 'primary', order_id, false FROM dw_fact_sales
    UNION ALL
    SELECT 'dw_dim_' || dimension, dimension || '_key', 'primary', key::VARCHAR, false
    FROM stored_members
    UNION ALL
    SELECT 'dw_dim_' || dimension,
           CASE dimension WHEN 'product' THEN 'material_code' WHEN 'plant' THEN 'plant_code'
                ELSE dimension || '_id' END,
           'natural', natural_id, false
    FROM stored_members
    UNION ALL
    SELECT 'dw_fact_sales', f.dimension || '_key', 'foreign', f.key::VARCHAR, m.key IS NULL
    FROM foreign_keys f LEFT JOIN stored_members m ON m.dimension = f.dimension AND m.key = f.key
)
SELECT table_name, column_name, kind, count(*) - count(value) AS null_rows,
       if(kind = 'foreign', NULL, count(value) - count(DISTINCT value)) AS duplicate_rows,
       if(kind = 'foreign', count(value) FILTER (orphan), NULL) AS orphan_rows,
       if(null_rows > 0 OR duplicate_rows > 0 OR orphan_rows > 0, 'FAIL', 'PASS') AS status
FROM cells
GROUP BY table_name, column_name, kind
