-- uses: sales
WITH sold AS (
    SELECT *, sum(quantity) OVER (PARTITION BY product_key, plant_key ORDER BY ship_date_key, order_id) AS upto
    FROM sales WHERE fulfillment_status IN ('In Transit', 'Delivered', 'Returned') AND quantity > 0
), received AS (
    SELECT *, sum(quantity) OVER (PARTITION BY product_key, plant_key ORDER BY received_date, purchase_no) AS upto
    FROM scm_purchase_orders WHERE received_date IS NOT NULL AND unit_cost_usd IS NOT NULL AND quantity > 0
), taken AS (
    SELECT s.order_id, s.quantity, s.revenue, r.unit_cost_usd,
           if(r.upto IS NULL, 0, least(s.upto, r.upto) - greatest(s.upto - s.quantity, r.upto - r.quantity)) AS units
    FROM sold s
    LEFT JOIN received r ON r.product_key = s.product_key AND r.plant_key = s.plant_key
        AND r.upto > s.upto - s.quantity AND s.upto > r.upto - r.quantity
)
SELECT order_id, sum(units)::BIGINT AS costed_units, quantity - costed_units AS uncosted_units,
       coalesce(sum(units * unit_cost_usd), 0) AS cost_usd, revenue AS net_revenue,
       if(uncosted_units = 0, round((revenue - cost_usd)::DECIMAL(38, 8), 4)::DOUBLE, NULL) AS gross_margin
FROM taken
GROUP BY order_id, quantity, revenue
