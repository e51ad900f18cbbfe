-- uses: sales
WITH totals AS (
    SELECT product_key, sum(revenue)::DECIMAL(32, 4) AS amount
    FROM sales
    WHERE product_key IS NOT NULL
    GROUP BY product_key
), ranked AS (
    SELECT *, row_number() OVER best_first AS "position", sum(amount) OVER best_first AS reached,
           sum(amount) OVER () AS total
    FROM totals
    WHERE amount > 0
    WINDOW best_first AS (ORDER BY amount DESC, product_key)
)
SELECT product_key, "position", amount::DOUBLE AS net_revenue,
       reached::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN 5 * (reached - amount) < 4 * total THEN 'A'
            WHEN 20 * (reached - amount) < 19 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
