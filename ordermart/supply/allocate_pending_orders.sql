WITH wanted AS (
    SELECT *, sum(quantity) OVER (PARTITION BY product_key, plant_key ORDER BY order_date_key, order_id) AS upto
    FROM dw_fact_sales WHERE fulfillment_status = 'Pending' AND quantity > 0
), sources AS (
    SELECT product_key, plant_key, due_date, purchase_no, quantity FROM scm_purchase_orders
    WHERE received_date IS NULL AND due_date IS NOT NULL AND quantity > 0
    UNION ALL
    SELECT product_key, plant_key, NULL, NULL, sum(on_hand) FROM scm_stock GROUP BY 1, 2 HAVING sum(on_hand) > 0
), offered AS (
    SELECT *, sum(quantity) OVER (PARTITION BY product_key, plant_key
                                  ORDER BY due_date NULLS FIRST, purchase_no) AS upto
    FROM sources
), taken AS (
    SELECT w.order_id, w.product_key, w.plant_key, w.quantity, o.due_date,
           if(o.upto IS NULL, 0, least(w.upto, o.upto) - greatest(w.upto - w.quantity, o.upto - o.quantity)) AS units
    FROM wanted w
    LEFT JOIN offered o ON o.product_key = w.product_key AND o.plant_key = w.plant_key
        AND o.upto > w.upto - w.quantity AND w.upto > o.upto - o.quantity
)
SELECT order_id, product_key, plant_key, quantity,
       sum(if(due_date IS NULL, units, 0))::BIGINT AS from_stock,
       sum(if(due_date IS NULL, 0, units))::BIGINT AS from_purchases,
       quantity - from_stock - from_purchases AS short_units,
       if(short_units = 0, greatest(max(due_date), DATE '2022-12-31'), NULL) AS available_date
FROM taken
GROUP BY 1, 2, 3, 4
