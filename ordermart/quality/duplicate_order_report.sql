-- uses: missing_tokens
WITH cells AS (
    SELECT id, row_no, name, if(list_contains((SELECT tokens FROM missing_tokens), text), NULL, text) AS value
    FROM (SELECT order_id AS id, * FROM stg_erp_raw QUALIFY count(*) OVER (PARTITION BY order_id) > 1)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (id, row_no))))
    WHERE NOT list_contains((SELECT tokens FROM missing_tokens), id)
), copies AS (
    SELECT id, row_no, list(value ORDER BY name) AS content FROM cells GROUP BY id, row_no
), disputed AS (
    SELECT id, name FROM cells GROUP BY id, name HAVING count(DISTINCT [value]) > 1
)
SELECT id AS order_id, count(*) AS occurrences, count(DISTINCT content) AS versions,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no,
       (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM disputed d WHERE d.id = c.id)
           AS differing_columns
FROM copies c
GROUP BY id
