-- The lines of the landed files that count, split into fields (null if the quoting is broken).
WITH counted AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM erp_export_lines
    WHERE line_text <> ''
), texts AS (
    SELECT *, ',' || if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text
    FROM counted
)
SELECT file_name, line_no, is_header,
       CASE WHEN regexp_full_match(text, '(,("([^"]|"")*"|[^",][^,]*|))+') THEN
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(text, ',("([^"]|"")*"|[^",][^,]*|)', 1)]
       END AS fields
FROM texts
