-- uses: sales
WITH days AS (
    SELECT unnest(generate_series(make_date(year(min(order_date)), 1, 1),
                                  make_date(year(max(ship_date)), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS full_date
    FROM sales
)
SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key, full_date,
       year(full_date)::INTEGER AS year, quarter(full_date)::INTEGER AS quarter,
       'Q' || quarter(full_date) AS quarter_name,
       month(full_date)::INTEGER AS month, day(full_date)::INTEGER AS day
FROM days
