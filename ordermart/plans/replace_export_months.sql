-- uses: clean_orders, sales
WITH exported AS (
    SELECT date_trunc('month', document_date)::DATE AS order_month, count(*) AS n,
           sum(quantity * coalesce(unit_price_usd, 0) * (1 - coalesce(discount_pct, 0))) AS revenue
    FROM clean_orders
    GROUP BY 1
), standing AS (
    SELECT order_month, count(*) AS n, sum(revenue) AS revenue FROM sales GROUP BY 1
)
SELECT order_month,
       CASE WHEN e.n IS NULL THEN 'kept' WHEN s.n IS NULL THEN 'added' ELSE 'replaced' END AS action,
       coalesce(s.n, 0) AS rows_before, coalesce(e.n, s.n) AS rows_after,
       coalesce(e.revenue, s.revenue) AS net_revenue
FROM exported e FULL JOIN standing s USING (order_month)
