WITH counted (table_name, row_count, min_rows, max_rows) AS (
    SELECT 'fact_sales', count(*), 1800::BIGINT, 2100::BIGINT FROM dw_fact_sales
    UNION ALL SELECT 'dim_customer', count(*), 250, 350 FROM dw_dim_customer
    UNION ALL SELECT 'dim_product', count(*), 150, 250 FROM dw_dim_product
    UNION ALL SELECT 'dim_vendor', count(*), 40, 60 FROM dw_dim_vendor
    UNION ALL SELECT 'dim_plant', count(*), 8, 15 FROM dw_dim_plant
)
SELECT *, row_count BETWEEN min_rows AND max_rows AS in_range, bool_and(in_range) OVER () AS load_ok
FROM counted
