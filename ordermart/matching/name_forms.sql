-- Each customer id with the countries and telling name forms that it was seen with.
-- uses: parsed_export
SELECT DISTINCT customer_id, country, regexp_replace(lower(customer_name), '[ .,]', '', 'g') AS form
FROM parsed_export
WHERE customer_id IS NOT NULL AND country IS NOT NULL AND form NOT IN ('', 'unknown')
