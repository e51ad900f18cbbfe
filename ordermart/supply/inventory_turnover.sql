WITH costs AS (
    SELECT product_key, sum(quantity * unit_cost_usd) / sum(quantity) AS cost FROM scm_purchase_orders
    WHERE plant_key IS NOT NULL AND received_date IS NOT NULL AND unit_cost_usd IS NOT NULL AND quantity > 0
    GROUP BY 1
), held AS (
    SELECT product_key, plant_key, sum(on_hand) AS on_hand FROM scm_stock GROUP BY 1, 2
), sent AS (
    SELECT product_key, plant_key, sum(quantity) AS units FROM dw_fact_sales
    WHERE quantity > 0 AND fulfillment_status IN ('In Transit', 'Delivered', 'Returned')
      AND ship_date_key BETWEEN 20220101 AND 20221231
    GROUP BY 1, 2
), pairs AS (
    SELECT product_key, plant_key, greatest(on_hand, 0) AS stock, coalesce(units, 0) AS shipped
    FROM held FULL JOIN sent USING (product_key, plant_key)
)
SELECT plant_key, category, sum(stock)::BIGINT AS stock_units,
       sum(if(cost IS NULL, stock, 0))::BIGINT AS unvalued_units,
       coalesce(sum(stock * cost), 0) AS stock_value, coalesce(sum(shipped * cost), 0) AS shipped_cost,
       coalesce(sum(stock * cost) FILTER (shipped = 0), 0) AS idle_value,
       shipped_cost / nullif(stock_value, 0) AS turnover
FROM pairs LEFT JOIN costs USING (product_key) LEFT JOIN dw_dim_product USING (product_key)
WHERE product_key IS NOT NULL AND plant_key IS NOT NULL
GROUP BY 1, 2
HAVING sum(stock + shipped) > 0
