-- uses: clean_orders
SELECT row_number() OVER (ORDER BY min(row_no)) AS vendor_key,
       vendor_id, 'Vendor ' || coalesce(vendor_id, 'nan') AS vendor_name
FROM clean_orders
GROUP BY vendor_id
