-- uses: missing_tokens
WITH cells AS (
    SELECT column_name, if(list_contains((SELECT tokens FROM missing_tokens), text), NULL, text) AS value
    FROM stg_erp_raw UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS n FROM cells
)
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS missing_rows,
       count(DISTINCT value) AS distinct_values,
       count(*) FILTER (regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                        AND abs(try_cast(value AS DOUBLE)) < 1e9) AS number_rows,
       count(*) FILTER (regexp_full_match(value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                        AND year(try_cast(value AS TIMESTAMP)) BETWEEN 1678 AND 2261) AS date_rows,
       min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_rows
FROM counted
GROUP BY column_name
