-- uses: clean_orders
WITH marked AS (
    SELECT *, lag([region, country, sales_segment]) OVER timeline
                  IS DISTINCT FROM [region, country, sales_segment] AS starts
    FROM clean_orders
    WHERE customer_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY document_date, row_no)
), numbered AS (
    SELECT *, count(*) FILTER (starts)
                  OVER (PARTITION BY customer_id ORDER BY document_date, row_no) AS version
    FROM marked
)
SELECT customer_id, version, region, country, sales_segment, min(document_date) AS valid_from,
       lead(min(document_date)) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS orders
FROM numbered
GROUP BY customer_id, version, region, country, sales_segment
