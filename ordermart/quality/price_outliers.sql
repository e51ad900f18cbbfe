-- uses: parsed_export
WITH priced AS (
    SELECT row_no, material_code, abs(price) AS price,
           median(abs(price)) OVER (PARTITION BY material_code) AS median_price
    FROM parsed_export
    WHERE material_code IS NOT NULL AND price IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY material_code) >= 5
)
SELECT *, if(price > median_price, 'high', 'low') AS direction
FROM priced
WHERE price > 4 * median_price OR price < median_price / 4
