-- uses: order_milestones
WITH waits AS (
    SELECT m.order_id, pending_at, min(changed_at) AS resolved_at
    FROM order_milestones m
    LEFT JOIN order_changes c ON c.order_id = m.order_id AND changed_at >= pending_at
        AND status IN ('In Transit', 'Delivered', 'Cancelled', 'Returned')
    GROUP BY m.order_id, pending_at
), timed AS (
    SELECT *, epoch(coalesce(resolved_at, (SELECT max(changed_at) FROM order_changes)) - pending_at)
                  / 3600 AS waited_hours
    FROM waits
)
SELECT * FROM timed WHERE waited_hours > 168
