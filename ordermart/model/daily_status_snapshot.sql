-- uses: order_changes
WITH days AS (
    SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY))::DATE
               AS snapshot_date
    FROM order_changes
), states AS (
    SELECT order_id, status, changed_at, change_no FROM order_changes
    UNION ALL SELECT order_id, fulfillment_status, '-infinity', 0 FROM dw_fact_sales
), standing AS (
    SELECT snapshot_date, status
    FROM days JOIN states ON changed_at::DATE <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, order_id
                               ORDER BY changed_at DESC, change_no DESC) = 1
)
SELECT snapshot_date, status AS fulfillment_status, count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS share
FROM standing
GROUP BY snapshot_date, status
