-- uses: star_view
SELECT region, count(*) AS orders, count(*) FILTER (fulfillment_status = 'Delivered') AS delivered,
       delivered / count(*) AS fulfillment_rate
FROM star_view
GROUP BY region
