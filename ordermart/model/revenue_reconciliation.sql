-- uses: clean_orders
WITH measured AS (
    SELECT c.*, p.price AS raw_price,
           c.quantity * coalesce(c.unit_price_usd, 0) * (1 - coalesce(c.discount_pct, 0)) AS measure
    FROM clean_orders c JOIN parsed_export p USING (row_no)
)
SELECT date_trunc('month', document_date)::DATE AS order_month,
       count(*) AS orders,
       sum(measure) AS measure_revenue,
       coalesce(sum(net_revenue_usd), 0) AS column_revenue,
       sum(if(discount_pct IS NULL, measure, 0)) AS no_discount_revenue,
       sum(if(raw_price IS NULL, measure, 0)) AS filled_price_revenue,
       sum(if(raw_price < 0, measure, 0)) AS flipped_price_revenue
FROM measured
GROUP BY 1
