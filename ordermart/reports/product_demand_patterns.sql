-- uses: sales
WITH months AS (
    SELECT product_key, order_month, sum(quantity) AS sold
    FROM sales
    WHERE product_key IS NOT NULL AND quantity > 0 AND fulfillment_status IS DISTINCT FROM 'Cancelled'
    GROUP BY product_key, order_month
)
SELECT product_key, sum(sold)::BIGINT AS units, count(*) AS demand_months,
       (date_diff('month', min(order_month), last_month) + 1) / count(*) AS demand_interval,
       if(count(*) >= 3, round(var_pop(sold) / avg(sold) ** 2, 9), NULL) AS size_variation,
       CASE WHEN count(*) < 3 THEN 'insufficient_history'
            WHEN demand_interval < 1.32 AND size_variation < 0.49 THEN 'smooth'
            WHEN demand_interval < 1.32 THEN 'erratic'
            WHEN size_variation < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS pattern
FROM (SELECT *, (SELECT max(s.order_month) FROM sales s) AS last_month FROM months)
GROUP BY product_key, last_month
