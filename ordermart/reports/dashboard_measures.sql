-- uses: star_view
WITH cells AS (
    SELECT year, grouping(region, sales_segment, category)::INTEGER AS rolled_up,
           region, sales_segment, category, count(*) AS orders, sum(net_revenue) AS net_revenue,
           count(*) FILTER (fulfillment_status = 'Delivered') AS delivered
    FROM star_view
    GROUP BY year, CUBE (region, sales_segment, category)
)
SELECT c.* EXCLUDE (delivered), b.net_revenue AS revenue_ly,
       if(round(b.net_revenue, 4) <> 0, (c.net_revenue - b.net_revenue) / b.net_revenue, NULL)
           AS yoy_growth,
       c.delivered / c.orders AS fulfillment_rate
FROM cells c
LEFT JOIN cells b ON b.year = c.year - 1 AND b.rolled_up = c.rolled_up
    AND b.region IS NOT DISTINCT FROM c.region AND b.category IS NOT DISTINCT FROM c.category
    AND b.sales_segment IS NOT DISTINCT FROM c.sales_segment
