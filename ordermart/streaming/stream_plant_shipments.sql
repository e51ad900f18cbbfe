-- uses: order_changes
WITH windowed AS (
    SELECT plant_code, order_id,
           (changed_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]))::TIMESTAMP AS window_start
    FROM order_changes
    WHERE plant_code IS NOT NULL AND status = 'In Transit'
)
SELECT plant_code, window_start, window_start + INTERVAL 7 DAY AS window_end,
       count(DISTINCT order_id) AS orders
FROM windowed
GROUP BY plant_code, window_start
