-- uses: latest_order_changes, changed_members
SELECT order_id, strftime(document_date, '%Y%m%d')::INTEGER AS order_date_key,
       strftime(ship_date, '%Y%m%d')::INTEGER AS ship_date_key,
       c.key AS customer_key, m.key AS product_key, v.key AS vendor_key, p.key AS plant_key,
       profit_center, fulfillment_status, currency, quantity, unit_price_usd, discount_pct,
       days_to_ship, sap_batch_id,
       if(order_id IN (SELECT f.order_id FROM dw_fact_sales f), 'updated', 'inserted') AS action
FROM latest_order_changes
JOIN changed_members c ON c.dimension = 'customer' AND c.natural_id IS NOT DISTINCT FROM customer_id
JOIN changed_members m ON m.dimension = 'product' AND m.natural_id IS NOT DISTINCT FROM material_code
JOIN changed_members v ON v.dimension = 'vendor' AND v.natural_id IS NOT DISTINCT FROM vendor_id
JOIN changed_members p ON p.dimension = 'plant' AND p.natural_id IS NOT DISTINCT FROM plant_code
UNION ALL SELECT *, 'kept' FROM dw_fact_sales ANTI JOIN latest_order_changes USING (order_id)
