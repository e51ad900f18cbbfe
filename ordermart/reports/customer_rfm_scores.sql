-- uses: sales
WITH buyers AS (
    SELECT customer_key, ((SELECT max(s.order_date) FROM sales s) - max(order_date))::INTEGER AS recency_days,
           count(*) AS orders, round(sum(revenue), 4) + 0 AS revenue
    FROM sales
    WHERE customer_key IS NOT NULL
    GROUP BY customer_key
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM buyers
