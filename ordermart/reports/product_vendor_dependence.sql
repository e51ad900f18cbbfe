WITH shares AS (
    SELECT product_key, vendor_key, sum(quantity) AS supplied,
           sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY product_key) AS share
    FROM dw_fact_sales
    WHERE quantity > 0 AND product_key IS NOT NULL AND vendor_key IS NOT NULL
    GROUP BY product_key, vendor_key
)
SELECT product_key, sum(supplied)::BIGINT AS units, count(*) AS vendors,
       first(vendor_key ORDER BY supplied DESC, vendor_key) AS top_vendor_key,
       max(share) AS top_share, sum(share * share) AS concentration
FROM shares
GROUP BY product_key
