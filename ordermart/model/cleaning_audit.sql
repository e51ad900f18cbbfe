-- uses: parsed_export
SELECT count(*) AS raw_rows,
       count(*) FILTER (row_no > first_row_no) AS duplicates_removed,
       count(*) FILTER (row_no = first_row_no AND NOT clean) AS rows_quarantined,
       count(*) FILTER (clean) AS clean_rows,
       count(*) FILTER (clean AND status <> fulfillment_status) AS statuses_mapped,
       count(*) FILTER (clean AND shipped < ordered) AS ship_dates_repaired,
       count(*) FILTER (clean AND price < 0) AS prices_flipped,
       count(*) FILTER (clean AND unit_price_usd IS NULL) AS prices_missing,
       count(*) FILTER (clean AND quantity IS NULL) AS quantities_missing,
       count(*) FILTER (clean AND customer_name IS NULL) AS names_missing,
       median(abs(price)) FILTER (clean) AS median_price
FROM (SELECT *, row_no = first_row_no AND defect IS NULL AS clean FROM parsed_export)
