-- uses: order_changes
WITH steps AS (
    SELECT lag(status) OVER timeline AS from_status, status AS to_status,
           epoch(changed_at - lag(changed_at) OVER timeline) / 3600 AS hours
    FROM order_changes
    WINDOW timeline AS (PARTITION BY order_id ORDER BY changed_at, change_no)
)
SELECT from_status, to_status, count(*) AS transitions,
       avg(hours) AS avg_hours, max(hours) AS max_hours,
       coalesce(from_status || '>' || to_status, '') IN (
           'Pending>In Transit', 'Pending>Cancelled', 'In Transit>Delivered', 'Delivered>Returned'
       ) AS regular
FROM steps
WHERE hours IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
