-- The rows of the export and of the feed with missing text as null, beside their typed values.
-- uses: missing_tokens
WITH blanked AS (
    SELECT row_no, change_no, changed_at, exported_at,
           CASE WHEN NOT list_contains((SELECT tokens FROM missing_tokens),
                                       COLUMNS(* EXCLUDE (row_no, change_no, changed_at, exported_at)))
                THEN COLUMNS(* EXCLUDE (row_no, change_no, changed_at, exported_at)) END AS "\0"
    FROM (FROM stg_erp_raw UNION ALL BY NAME FROM stg_erp_delta)
), shaped AS (
    SELECT *,
           '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?' AS a_date,
           ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS a_number,
           if(regexp_full_match(document_date, a_date), try_cast(document_date AS TIMESTAMP), NULL) AS d,
           if(regexp_full_match(ship_date, a_date), try_cast(ship_date AS TIMESTAMP), NULL) AS s,
           if(regexp_full_match(quantity, a_number), try_cast(quantity AS DOUBLE), NULL) AS q,
           if(regexp_full_match(unit_price_usd, a_number), try_cast(unit_price_usd AS DOUBLE), NULL) AS p,
           if(regexp_full_match(discount_pct, a_number), try_cast(discount_pct AS DOUBLE), NULL) AS r
    FROM blanked
)
SELECT * EXCLUDE (a_date, a_number, d, s, q, p, r),
       if(year(d) BETWEEN 1678 AND 2261, d, NULL) AS ordered,
       if(year(s) BETWEEN 1678 AND 2261, s, NULL) AS shipped,
       if(abs(q) < 1e9, q, NULL) AS units,
       if(abs(p) < 1e9, p, NULL) AS price,
       if(abs(r) < 1e9, r, NULL) AS discount,
       CASE fulfillment_status WHEN 'delivered' THEN 'Delivered' WHEN 'PENDING' THEN 'Pending'
            WHEN 'in transit' THEN 'In Transit' ELSE fulfillment_status END AS status,
       if(shipped < ordered, ordered + INTERVAL 3 DAY, shipped) AS shipped_repaired,
       CASE WHEN ordered IS NULL THEN 'document_date'
            WHEN shipped IS NULL THEN 'ship_date'
            WHEN quantity IS NOT NULL AND units IS NULL THEN 'quantity'
            WHEN unit_price_usd IS NOT NULL AND price IS NULL THEN 'unit_price_usd'
            WHEN discount_pct IS NOT NULL AND discount IS NULL THEN 'discount_pct' END AS defect
FROM shaped
