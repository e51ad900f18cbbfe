-- uses: changed_members
WITH changed AS (
    SELECT key AS customer_key, customer_id, coalesce(customer_name, 'Unknown') AS customer_name,
           region, country, sales_segment, if(is_new, 'inserted', 'updated') AS action
    FROM usable_changes
    JOIN changed_members ON dimension = 'customer' AND natural_id IS NOT DISTINCT FROM customer_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_no DESC) = 1
)
SELECT * FROM changed
UNION ALL SELECT *, 'kept' FROM dw_dim_customer ANTI JOIN changed USING (customer_key)
