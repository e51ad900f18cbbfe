-- uses: parsed_rows
SELECT DISTINCT change_no, changed_at, exported_at, order_id, customer_id, fulfillment_status,
                quantity, unit_price_usd
FROM parsed_rows
WHERE change_no IS NOT NULL
