-- uses: sales
WITH used AS (
    SELECT * FROM sales WHERE plant_key IS NOT NULL AND fulfillment_status IS DISTINCT FROM 'Cancelled'
), grid AS (
    SELECT plant_key, unnest((SELECT generate_series(min(order_date), max(ship_date), INTERVAL 1 DAY)
                              FROM used))::DATE AS day
    FROM (SELECT DISTINCT plant_key FROM used)
), order_days AS (
    SELECT *, unnest(generate_series(order_date, ship_date, INTERVAL 1 DAY))::DATE AS day FROM used
)
SELECT plant_key, day, count(*) FILTER (order_date = day) AS placed,
       count(*) FILTER (ship_date = day) AS shipped, count(*) FILTER (ship_date > day) AS open_orders,
       sum(if(ship_date > day, quantity, 0))::BIGINT AS open_units
FROM grid LEFT JOIN order_days USING (plant_key, day)
GROUP BY plant_key, day
