-- uses: usable_changes
SELECT order_id, change_no, changed_at, count(*) OVER (PARTITION BY order_id) AS versions,
       ordered AS document_date, shipped_repaired AS ship_date,
       customer_id, material_code, vendor_id, plant_code, profit_center,
       status AS fulfillment_status, currency, coalesce(trunc(units), 1)::BIGINT AS quantity,
       coalesce(abs(price), (SELECT median(f.unit_price_usd) FROM dw_fact_sales f)) AS unit_price_usd,
       discount AS discount_pct,
       (date_diff('second', ordered, shipped_repaired) // 86400)::INTEGER AS days_to_ship,
       sap_batch_id
FROM usable_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_no DESC) = 1
