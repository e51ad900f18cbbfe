-- uses: parsed_export
WITH mentions AS (
    SELECT unnest(['customer', 'product', 'vendor', 'plant']) AS dimension,
           unnest([customer_id, material_code, vendor_id, plant_code]) AS natural_id
    FROM parsed_export
)
SELECT dimension, natural_id, count(*) AS row_count,
       first_value(natural_id) OVER commonest_first AS usual_id,
       first_value(count(*)) OVER commonest_first AS usual_row_count
FROM mentions
WHERE natural_id IS NOT NULL
GROUP BY dimension, natural_id
WINDOW commonest_first AS (
    PARTITION BY dimension, ltrim(upper(trim(natural_id, ' ')), '0') ORDER BY count(*) DESC, natural_id
)
QUALIFY natural_id <> usual_id
