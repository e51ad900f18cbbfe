-- uses: sales
WITH years AS (
    SELECT product_key, year, material_code, sum(revenue) AS net_revenue
    FROM sales LEFT JOIN dw_dim_product USING (product_key)
    GROUP BY product_key, year, material_code
)
SELECT y.*, b.net_revenue AS revenue_ly,
       if(round(b.net_revenue, 4) <> 0, (y.net_revenue - b.net_revenue) / b.net_revenue, NULL)
           AS yoy_growth
FROM years y
LEFT JOIN years b ON b.year = y.year - 1 AND b.product_key IS NOT DISTINCT FROM y.product_key
