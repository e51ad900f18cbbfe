-- uses: sales
WITH years AS (
    SELECT year, category, product_key, material_code, sum(revenue) AS net_revenue,
           sum(sum(revenue)) OVER (PARTITION BY year, category) AS total
    FROM sales JOIN dw_dim_product USING (product_key)
    GROUP BY year, category, product_key, material_code
)
SELECT year, category,
       row_number() OVER (PARTITION BY year, category
                          ORDER BY round(net_revenue, 4) DESC, product_key)::INTEGER AS "position",
       product_key, material_code, net_revenue,
       if(round(total, 4) <> 0, net_revenue / total, NULL) AS revenue_share
FROM years
QUALIFY "position" <= 10
