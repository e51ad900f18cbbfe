-- uses: usable_changes
WITH offers AS (
    SELECT order_id, exported_at, max((changed_at, change_no)) AS version
    FROM usable_changes
    GROUP BY order_id, exported_at
), outcomes AS (
    SELECT o.exported_at,
           CASE WHEN bool_or(e.version > o.version) THEN 'stale'
                WHEN count(e.order_id) > 0 OR count(f.order_id) > 0 THEN 'updated'
                ELSE 'inserted' END AS outcome
    FROM offers o
    LEFT JOIN offers e ON e.order_id = o.order_id AND e.exported_at < o.exported_at
    LEFT JOIN dw_fact_sales f ON f.order_id = o.order_id
    GROUP BY o.exported_at, o.order_id
), deliveries AS (
    SELECT exported_at, count(*) AS delivered_rows,
           count(DISTINCT change_no) FILTER (order_id IS NULL OR defect IS NOT NULL) AS quarantined
    FROM parsed_rows
    WHERE change_no IS NOT NULL
    GROUP BY exported_at
), audit AS (
    SELECT exported_at, delivered_rows, quarantined,
           count(*) FILTER (outcome = 'inserted') AS inserted,
           count(*) FILTER (outcome = 'updated') AS updated,
           count(*) FILTER (outcome = 'stale') AS stale
    FROM deliveries LEFT JOIN outcomes USING (exported_at)
    GROUP BY exported_at, delivered_rows, quarantined
)
SELECT *, ((SELECT count(*) FROM dw_fact_sales) + sum(inserted) OVER (ORDER BY exported_at))::BIGINT
              AS fact_rows
FROM audit
