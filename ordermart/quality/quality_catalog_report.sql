-- uses: clean_orders
WITH verdicts (n, passes) AS (
    SELECT unnest([1, 2, 3, 4, 13, 5, 12, 6, 7, 8]),
           unnest([order_id IS NOT NULL, customer_id IS NOT NULL, unit_price_usd IS NOT NULL,
                   quantity IS NOT NULL, material_code IS NOT NULL, price >= 0,
                   discount BETWEEN 0 AND 1, shipped >= ordered,
                   coalesce(status, '') IN ('Delivered', 'Pending', 'In Transit', 'Cancelled', 'Returned'),
                   row_no = first_row_no])
    FROM parsed_export
    UNION ALL SELECT 11, net_revenue_usd >= 0 FROM clean_orders
    UNION ALL SELECT 9, coalesce(customer_key IN (SELECT d.customer_key FROM dw_dim_customer d), false)
              FROM dw_fact_sales
    UNION ALL SELECT 10, coalesce(product_key IN (SELECT d.product_key FROM dw_dim_product d), false)
              FROM dw_fact_sales
)
SELECT printf('DQ-%03d', n) AS check_id,
       CASE WHEN n <= 4 OR n = 13 THEN 'Completeness' WHEN n <= 7 THEN 'Validity'
            WHEN n = 8 THEN 'Uniqueness' WHEN n <= 10 THEN 'Ref. Integrity'
            ELSE 'Business Rule' END AS category,
       CASE WHEN n IN (1, 2, 8, 9, 10) THEN 'Critical' WHEN n = 12 THEN 'Medium'
            ELSE 'High' END AS severity,
       count(*) FILTER (passes) AS passed, count(*) FILTER (NOT passes) AS failed,
       coalesce(round_even(100 * passed / nullif(passed + failed, 0) * 100, 0) / 100, 0) AS pass_rate,
       CASE WHEN failed = 0 THEN 'PASS' WHEN n = 12 THEN 'WARN' ELSE 'FAIL' END AS status
FROM verdicts
GROUP BY n
