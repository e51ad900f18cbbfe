-- uses: clean_orders
WITH quarters AS (
    SELECT year(document_date)::INTEGER AS year, 'Q' || quarter(document_date) AS quarter_name,
           count(*) AS orders, count(*) FILTER (fulfillment_status = 'Delivered') AS delivered,
           sum(quantity * coalesce(unit_price_usd, 0) * (1 - coalesce(discount_pct, 0))) AS net_revenue
    FROM clean_orders
    GROUP BY 1, 2
)
SELECT q.year, q.quarter_name, q.orders, q.net_revenue,
       round(100 * (q.net_revenue - b.net_revenue) / nullif(b.net_revenue, 0), 1) + 0 AS yoy_growth_pct,
       q.delivered / q.orders AS fulfillment_rate
FROM quarters q LEFT JOIN quarters b ON b.year = q.year - 1 AND b.quarter_name = q.quarter_name
