WITH changes AS (
    SELECT exported_at, count(*) AS deliveries, epoch(exported_at - changed_at) / 3600 AS delay
    FROM stg_erp_delta
    GROUP BY change_no, changed_at, exported_at
)
SELECT exported_at, count(*) AS changes, (sum(deliveries) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (delay > 24) AS late_changes,
       avg(delay) AS avg_delay_hours, max(delay) AS max_delay_hours
FROM changes
GROUP BY exported_at
