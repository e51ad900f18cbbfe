-- uses: name_forms
WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
    FROM name_forms a JOIN name_forms b USING (country, form)
), reach (customer_id, other) AS (
    SELECT DISTINCT customer_id, customer_id FROM parsed_export WHERE customer_id IS NOT NULL
    UNION SELECT customer_id, b FROM reach JOIN links ON a = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
