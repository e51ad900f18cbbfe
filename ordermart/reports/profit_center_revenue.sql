-- uses: sales
SELECT profit_center, year, count(*) AS orders,
       sum(quantity * coalesce(unit_price_usd, 0)) AS gross_revenue, sum(revenue) AS net_revenue,
       sum(if(fulfillment_status = 'Delivered', revenue, 0)) AS delivered_revenue,
       sum(if(fulfillment_status IN ('Pending', 'In Transit'), revenue, 0)) AS open_revenue,
       sum(if(fulfillment_status = 'Cancelled', revenue, 0)) AS cancelled_revenue,
       sum(if(fulfillment_status = 'Returned', revenue, 0)) AS returned_revenue,
       sum(if(fulfillment_status IN ('Delivered', 'Pending', 'In Transit', 'Cancelled', 'Returned'),
              0, revenue)) AS other_revenue
FROM sales
GROUP BY profit_center, year
