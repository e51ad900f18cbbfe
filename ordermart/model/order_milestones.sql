-- uses: order_changes
SELECT order_id, count(*) AS changes,
       min(changed_at) FILTER (status = 'Pending') AS pending_at,
       min(changed_at) FILTER (status = 'In Transit') AS in_transit_at,
       min(changed_at) FILTER (status = 'Delivered') AS delivered_at,
       min(changed_at) FILTER (status = 'Cancelled') AS cancelled_at,
       min(changed_at) FILTER (status = 'Returned') AS returned_at,
       last(status ORDER BY changed_at, change_no) AS current_status,
       if(delivered_at >= in_transit_at, epoch(delivered_at - in_transit_at) / 3600, NULL)
           AS transit_hours
FROM order_changes
GROUP BY order_id
