-- uses: parsed_export
WITH kept AS (
    SELECT *,
           coalesce(trunc(units), 1)::BIGINT AS whole_units,
           coalesce(abs(price), median(abs(price)) OVER ()) AS filled_price
    FROM parsed_export
    WHERE row_no = first_row_no AND defect IS NULL
)
SELECT row_no, order_id, ordered AS document_date, shipped_repaired AS ship_date, customer_id,
       coalesce(customer_name, 'Unknown') AS customer_name, region, country, sales_segment,
       material_code, material_desc, category, vendor_id, plant_code, profit_center,
       status AS fulfillment_status, currency, whole_units AS quantity,
       filled_price AS unit_price_usd, discount AS discount_pct, sap_batch_id,
       round_even(whole_units * filled_price * 100, 0) / 100 AS gross_revenue_usd,
       round_even(gross_revenue_usd * (1 - discount) * 100, 0) / 100 AS net_revenue_usd,
       (date_diff('second', ordered, shipped_repaired) // 86400)::INTEGER AS days_to_ship
FROM kept
