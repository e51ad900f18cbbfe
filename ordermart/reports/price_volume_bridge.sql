-- uses: sales
WITH years AS (
    SELECT category, product_key, year, sum(quantity)::BIGINT AS q, sum(revenue) AS r
    FROM sales JOIN dw_dim_product USING (product_key)
    WHERE quantity > 0
    GROUP BY category, product_key, year
), paired AS (
    SELECT coalesce(y.category, b.category) AS category, coalesce(y.year, b.year + 1) AS year,
           y.q, y.r, b.q AS q0, b.r AS r0
    FROM years y FULL JOIN years b ON b.product_key = y.product_key AND b.year + 1 = y.year
)
SELECT category, year, coalesce(sum(r0), 0) AS revenue_ly, coalesce(sum(r), 0) AS net_revenue,
       coalesce(sum((q - q0) * r0 / q0), 0) AS volume_effect,
       coalesce(sum(r - q * r0 / q0), 0) AS price_effect,
       coalesce(sum(r) FILTER (q0 IS NULL), 0) AS new_effect,
       coalesce(sum(-r0) FILTER (q IS NULL), 0) AS lost_effect
FROM paired
WHERE year > (SELECT min(a.year) FROM years a) AND year <= (SELECT max(a.year) FROM years a)
GROUP BY category, year
