-- uses: sales
WITH quarters AS (
    SELECT year, quarter_name, sum(revenue) AS net_revenue FROM sales GROUP BY year, quarter_name
)
SELECT q.*, round(100 * (q.net_revenue - b.net_revenue) / nullif(b.net_revenue, 0), 1) + 0
                AS yoy_growth_pct
FROM quarters q LEFT JOIN quarters b ON b.year = q.year - 1 AND b.quarter_name = q.quarter_name
