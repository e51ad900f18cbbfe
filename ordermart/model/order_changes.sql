-- Each change that names an order, once.
-- uses: parsed_rows
SELECT DISTINCT * EXCLUDE (row_no)
FROM parsed_rows
WHERE change_no IS NOT NULL AND order_id IS NOT NULL
