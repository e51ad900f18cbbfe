-- uses: order_changes
SELECT * FROM order_changes WHERE defect IS NULL
