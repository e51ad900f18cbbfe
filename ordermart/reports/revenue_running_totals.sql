-- uses: star_view
WITH months AS (
    SELECT region, date_trunc('month', order_date)::DATE AS m, sum(net_revenue) AS amount
    FROM star_view
    GROUP BY 1, 2
), grid AS (
    SELECT region, (SELECT min(m) FROM months) AS first_month,
           unnest((SELECT generate_series(min(m), max(m), INTERVAL 1 MONTH) FROM months))::DATE
               AS order_month
    FROM (SELECT DISTINCT region FROM months)
)
SELECT g.region, order_month,
       sum(if(m = order_month, amount, 0)) AS net_revenue,
       sum(if(year(m) = year(order_month) AND m <= order_month, amount, 0)) AS ytd_revenue,
       CASE WHEN date_diff('month', first_month, order_month) >= 12 THEN
           sum(if(year(m) = year(order_month) - 1 AND month(m) <= month(order_month), amount, 0))
       END AS ytd_revenue_ly,
       sum(if(date_diff('month', m, order_month) BETWEEN 0 AND 11, amount, 0)) AS trailing_12m_revenue
FROM grid g JOIN months ON months.region IS NOT DISTINCT FROM g.region
GROUP BY g.region, order_month, first_month
