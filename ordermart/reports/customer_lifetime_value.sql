-- uses: sales
SELECT customer_key, customer_id, customer_name, count(*) AS orders,
       sum(revenue) AS lifetime_revenue, avg(revenue) AS avg_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM sales LEFT JOIN dw_dim_customer USING (customer_key)
WHERE customer_key IS NOT NULL
GROUP BY customer_key, customer_id, customer_name
