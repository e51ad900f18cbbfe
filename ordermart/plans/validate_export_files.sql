-- uses: landed_lines
WITH files AS (
    SELECT file_name, coalesce(any_value(fields) FILTER (is_header), []) AS header,
           count(*) FILTER (NOT is_header) AS row_count
    FROM (SELECT DISTINCT file_name FROM erp_export_lines) LEFT JOIN landed_lines USING (file_name)
    GROUP BY file_name
)
SELECT file_name, len(header)::INTEGER AS col_count, row_count,
       coalesce(list_aggregate(
           [name FOR name IN ['order_id', 'document_date', 'ship_date', 'customer_id', 'material_code',
                              'quantity', 'unit_price_usd', 'fulfillment_status']
            IF NOT list_contains(header, name)], 'string_agg', ','), '') AS missing_columns,
       CASE WHEN missing_columns <> '' THEN 'missing_columns' WHEN row_count = 0 THEN 'empty'
            ELSE 'ok' END AS verdict
FROM files
