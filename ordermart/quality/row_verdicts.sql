-- Every row of the export and the feed under each check: true passes, null doesn't count.
-- uses: parsed_rows
WITH judged AS (
    SELECT row_no, changed_at, order_id, sap_batch_id,
           order_id IS NOT NULL AS "NULL order_id",
           customer_id IS NOT NULL AS "NULL customer_id",
           row_no = min(row_no) OVER (PARTITION BY order_id) AS "ORDER_ID unique",
           unit_price_usd IS NOT NULL AS "NULL unit_price_usd",
           quantity IS NOT NULL AS "NULL quantity",
           material_code IS NOT NULL AS "NULL material_code",
           coalesce(status, '') IN ('Delivered', 'Pending', 'In Transit', 'Cancelled', 'Returned')
               AS "Valid fulfillment_status",
           price >= 0 AS "unit_price_usd >= 0",
           ordered IS NOT NULL AND shipped IS NOT NULL AS "Valid date formats"
    FROM parsed_rows
)
SELECT *, if("check" IN ('NULL order_id', 'NULL customer_id', 'ORDER_ID unique'), 'Critical', 'High')
              AS severity
FROM judged UNPIVOT INCLUDE NULLS (
    passes FOR "check" IN (COLUMNS(* EXCLUDE (row_no, changed_at, order_id, sap_batch_id))))
