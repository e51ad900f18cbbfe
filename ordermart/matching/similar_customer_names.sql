-- uses: name_forms
WITH forms AS (
    SELECT country, form, count(*) AS customers FROM name_forms GROUP BY country, form
), shortened AS (
    SELECT country, form, i, left(form, i - 1) || substr(form, i + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(form))) AS i FROM forms)
), pairs (country, form_a, form_b) AS (
    SELECT country, a.form, b.form
    FROM shortened a JOIN shortened b USING (country, i, rest)
    WHERE a.form < b.form
    UNION SELECT country, least(form, rest), greatest(form, rest) FROM shortened
)
SELECT p.*, a.customers AS customers_a, b.customers AS customers_b
FROM pairs p
JOIN forms a ON a.country = p.country AND a.form = form_a
JOIN forms b ON b.country = p.country AND b.form = form_b
