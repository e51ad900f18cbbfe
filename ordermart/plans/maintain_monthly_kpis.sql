-- uses: latest_order_changes, sales
WITH versions AS (
    SELECT order_month, profit_center, is_delivered, revenue, true AS was_stored,
           order_id NOT IN (SELECT l.order_id FROM latest_order_changes l) AS stands
    FROM sales
    UNION ALL
    SELECT date_trunc('month', document_date)::DATE, profit_center, fulfillment_status = 'Delivered',
           quantity * coalesce(unit_price_usd, 0) * (1 - coalesce(discount_pct, 0)), false, true
    FROM latest_order_changes
)
SELECT order_month, profit_center, count(*) FILTER (was_stored) AS orders_before,
       count(*) FILTER (stands) AS orders, count(*) FILTER (stands AND is_delivered) AS delivered,
       sum(revenue) FILTER (stands) AS net_revenue
FROM versions
GROUP BY order_month, profit_center
HAVING bool_or(stands)
