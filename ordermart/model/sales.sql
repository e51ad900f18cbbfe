-- The stored fact with each order's days, calendar attributes and revenue.
SELECT *,
       strptime(order_date_key::VARCHAR, '%Y%m%d')::DATE AS order_date,
       strptime(ship_date_key::VARCHAR, '%Y%m%d')::DATE AS ship_date,
       date_trunc('month', order_date)::DATE AS order_month,
       year(order_date)::INTEGER AS year,
       'Q' || quarter(order_date) AS quarter_name,
       quantity * coalesce(unit_price_usd, 0) * (1 - coalesce(discount_pct, 0)) AS revenue,
       fulfillment_status IS NOT DISTINCT FROM 'Delivered' AS is_delivered
FROM dw_fact_sales
