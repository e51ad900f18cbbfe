-- The parsed export, each row with the number of its order's first row.
-- uses: parsed_rows
SELECT * EXCLUDE (change_no, changed_at, exported_at),
       min(row_no) OVER (PARTITION BY order_id) AS first_row_no
FROM parsed_rows
WHERE row_no IS NOT NULL
