-- uses: clean_orders
WITH compared AS (
    SELECT coalesce(e.order_id, w.order_id) AS order_id,
           CASE WHEN w.order_id IS NULL THEN 'added' WHEN e.order_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           concat_ws(',',
               if(strftime(e.document_date, '%Y%m%d')::INTEGER <> w.order_date_key, 'order_date_key', NULL),
               if(strftime(e.ship_date, '%Y%m%d')::INTEGER <> w.ship_date_key, 'ship_date_key', NULL),
               if(e.customer_id IS DISTINCT FROM w.customer_id, 'customer_id', NULL),
               if(e.fulfillment_status IS DISTINCT FROM w.fulfillment_status, 'fulfillment_status', NULL),
               if(e.quantity <> w.quantity, 'quantity', NULL),
               if(e.unit_price_usd IS DISTINCT FROM w.unit_price_usd, 'unit_price_usd', NULL),
               if(e.discount_pct IS DISTINCT FROM w.discount_pct, 'discount_pct', NULL)) AS differing
    FROM (FROM clean_orders WHERE order_id IS NOT NULL) e
    FULL JOIN (FROM dw_fact_sales LEFT JOIN dw_dim_customer USING (customer_key)) w
        ON e.order_id = w.order_id
)
SELECT order_id, change, if(change = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE change <> 'changed' OR differing <> ''
