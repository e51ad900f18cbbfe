-- uses: sales
WITH grid AS (
    SELECT plant_key, unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)
                              FROM sales))::DATE AS order_date
    FROM (SELECT DISTINCT plant_key FROM sales WHERE plant_key IS NOT NULL)
), counts AS (
    SELECT plant_key, order_date, count(order_id) AS orders
    FROM grid LEFT JOIN sales USING (plant_key, order_date)
    GROUP BY plant_key, order_date
)
SELECT c.plant_key, c.order_date, c.orders, if(count(h.orders) = 8, avg(h.orders), NULL) AS expected,
       CASE WHEN expected IS NULL THEN 'unknown'
            WHEN c.orders - expected > greatest(5, expected / 2) THEN 'high'
            WHEN expected - c.orders > greatest(5, expected / 2) THEN 'low'
            ELSE 'normal' END AS verdict
FROM counts c
LEFT JOIN (SELECT plant_key, orders, order_date + unnest([7, 14, 21, 28, 35, 42, 49, 56]) AS later
           FROM counts) h ON h.plant_key = c.plant_key AND h.later = c.order_date
GROUP BY c.plant_key, c.order_date, c.orders
