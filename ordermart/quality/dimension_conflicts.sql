-- uses: clean_orders
WITH cells AS (
    SELECT row_no,
           unnest(['customer_name', 'region', 'country', 'sales_segment', 'material_desc', 'category'])
               AS attribute,
           unnest([customer_id, customer_id, customer_id, customer_id, material_code, material_code])
               AS natural_id,
           unnest([customer_name, region, country, sales_segment, material_desc, category]) AS value
    FROM clean_orders
), weighed AS (
    SELECT *, count(*) OVER (PARTITION BY attribute, natural_id, value) AS n,
           first_value(value) OVER (PARTITION BY attribute, natural_id ORDER BY row_no) AS kept_value
    FROM cells
    WHERE natural_id IS NOT NULL
)
SELECT attribute, natural_id, count(DISTINCT [value]) AS distinct_values, kept_value,
       count(*) FILTER (value IS DISTINCT FROM kept_value) AS disagreeing_orders,
       first(value ORDER BY n DESC, row_no) AS commonest_value
FROM weighed
GROUP BY attribute, natural_id, kept_value
HAVING distinct_values > 1
