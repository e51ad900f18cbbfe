WITH orders AS (
    SELECT f.plant_key, f.vendor_key,
           count(*) FILTER (d.quantity > 0 AND delivered_date <= promised_date) > 0 AS on_time,
           coalesce(sum(d.quantity), 0) >= f.quantity AS in_full,
           coalesce(sum(d.quantity) FILTER (delivered_date <= promised_date), 0) >= f.quantity AS early
    FROM dw_fact_sales f
    JOIN scm_order_promises USING (order_id)
    LEFT JOIN (SELECT DISTINCT * FROM scm_deliveries WHERE delivered_date <= '2022-12-31') d USING (order_id)
    WHERE f.quantity > 0 AND fulfillment_status IS DISTINCT FROM 'Cancelled' AND promised_date <= '2022-12-31'
    GROUP BY order_id, f.plant_key, f.vendor_key, f.quantity
)
SELECT level, if(level = 'vendor', NULL, plant_key) AS plant_key,
       if(level = 'plant', NULL, vendor_key) AS vendor_key, count(*) AS due_orders,
       count(*) FILTER (on_time) AS on_time, count(*) FILTER (in_full) AS in_full,
       count(*) FILTER (in_full AND early) AS otif, otif / due_orders AS otif_rate
FROM (SELECT *, unnest(['plant', 'vendor', 'plant_vendor']) AS level FROM orders)
GROUP BY 1, 2, 3
