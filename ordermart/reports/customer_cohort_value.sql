-- uses: sales
WITH placed AS (
    SELECT customer_key, revenue, order_date, max(order_date) OVER () AS latest,
           date_trunc('quarter', min(order_date) OVER (PARTITION BY customer_key))::DATE AS cohort
    FROM sales
    WHERE customer_key IS NOT NULL
), grid AS (
    SELECT cohort, count(DISTINCT customer_key) AS cohort_size,
           unnest(generate_series(0, date_diff('quarter', cohort, max(latest))))::INTEGER AS age
    FROM placed
    GROUP BY cohort
)
SELECT g.cohort, age, cohort_size, count(DISTINCT customer_key) AS active_customers,
       active_customers / cohort_size AS retention, coalesce(sum(revenue), 0) AS net_revenue,
       sum(sum(revenue)) OVER (PARTITION BY g.cohort ORDER BY age) / cohort_size AS value_per_customer
FROM grid g
LEFT JOIN placed p ON p.cohort = g.cohort AND date_diff('quarter', p.cohort, order_date) = age
GROUP BY g.cohort, age, cohort_size
