-- uses: missing_tokens, clean_orders
SELECT column_name, token, count(*) AS export_cells,
       NOT (token = 'NA' AND column_name IN ('region', 'country')) AS read_as_missing,
       if(read_as_missing, 0, count(*) FILTER (row_no IN (SELECT row_no FROM clean_orders))) AS kept_cells
FROM stg_erp_raw UNPIVOT (token FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
WHERE list_contains((SELECT tokens FROM missing_tokens), token)
GROUP BY column_name, token
