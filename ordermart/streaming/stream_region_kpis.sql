-- uses: latest_order_changes
SELECT document_date::DATE AS order_date, region, count(*) AS orders,
       sum(quantity * coalesce(unit_price_usd, 0) * (1 - coalesce(discount_pct, 0))) AS net_revenue,
       count(*) FILTER (fulfillment_status = 'Delivered') / count(*) AS fulfillment_rate
FROM latest_order_changes
LEFT JOIN (SELECT customer_id, first(region ORDER BY customer_key) AS region
           FROM dw_dim_customer GROUP BY customer_id) USING (customer_id)
GROUP BY 1, 2
