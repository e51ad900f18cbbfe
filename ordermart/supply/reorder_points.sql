-- uses: sales
WITH daily AS (
    SELECT product_key, plant_key, order_date, sum(quantity) AS units,
           sum(if(fulfillment_status = 'Pending', quantity, 0)) AS pending,
           max(order_date) OVER () - min(order_date) OVER () + 1 AS days
    FROM sales
    WHERE quantity > 0 AND fulfillment_status IS DISTINCT FROM 'Cancelled' AND product_key + plant_key IS NOT NULL
    GROUP BY 1, 2, 3
), demand AS (
    SELECT product_key, plant_key, sum(units) / days AS d, sum(pending)::BIGINT AS backlog,
           (days * sum(units * units) - sum(units) * sum(units)) / days ** 2 AS v
    FROM daily GROUP BY 1, 2, days
), bought AS (
    SELECT *, if(received_date >= ordered_date, received_date - ordered_date, NULL) AS took
    FROM scm_purchase_orders WHERE product_key + plant_key IS NOT NULL
), of_pair AS (
    SELECT product_key, plant_key, avg(took) AS l1, var_pop(took) AS w1,
           sum(quantity) FILTER (received_date IS NULL AND quantity > 0) AS coming
    FROM bought GROUP BY 1, 2
)
SELECT product_key, plant_key, d AS daily_demand,
       coalesce(l1, l2, l3) AS lead_days,
       1.65 * sqrt(lead_days * v + d * d * coalesce(w1, w2, w3)) AS safety_stock,
       d * lead_days + safety_stock AS reorder_point,
       coalesce(held, 0)::BIGINT AS on_hand, coalesce(coming, 0)::BIGINT AS on_order, backlog,
       on_hand + on_order - backlog <= reorder_point AS reorder
FROM demand
LEFT JOIN of_pair USING (product_key, plant_key)
LEFT JOIN (SELECT product_key, avg(took) AS l2, var_pop(took) AS w2 FROM bought GROUP BY 1) USING (product_key)
LEFT JOIN (SELECT product_key, plant_key, sum(on_hand) AS held FROM scm_stock GROUP BY 1, 2) USING (product_key, plant_key)
LEFT JOIN (SELECT avg(took) AS l3, var_pop(took) AS w3 FROM bought) ON true
