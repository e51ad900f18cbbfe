-- uses: parsed_export
SELECT row_no, order_id, first_row_no,
       if(row_no > first_row_no, 'duplicate', defect) AS reason,
       CASE reason WHEN 'document_date' THEN document_date WHEN 'ship_date' THEN ship_date
            WHEN 'quantity' THEN quantity WHEN 'unit_price_usd' THEN unit_price_usd
            WHEN 'discount_pct' THEN discount_pct END AS bad_value
FROM parsed_export
WHERE reason IS NOT NULL
