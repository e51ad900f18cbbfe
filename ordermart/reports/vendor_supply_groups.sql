WITH RECURSIVE supplies AS (
    SELECT DISTINCT vendor_key, product_key
    FROM dw_fact_sales JOIN dw_dim_vendor USING (vendor_key) JOIN dw_dim_product USING (product_key)
    WHERE vendor_id IS NOT NULL AND material_code IS NOT NULL
), links AS (
    SELECT DISTINCT a.vendor_key AS a, b.vendor_key AS b
    FROM supplies a JOIN supplies b USING (product_key)
), reach (vendor_key, other) AS (
    SELECT a, b FROM links
    UNION SELECT vendor_key, b FROM reach JOIN links ON a = other
), members AS (
    SELECT vendor_key, min(other) AS group_key, count(*) AS group_vendors FROM reach GROUP BY 1
), ranges AS (
    SELECT group_key, count(DISTINCT product_key) AS group_products
    FROM members JOIN supplies USING (vendor_key)
    GROUP BY group_key
)
SELECT * FROM members JOIN ranges USING (group_key)
