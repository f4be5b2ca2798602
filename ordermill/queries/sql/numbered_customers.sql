SELECT *,
       TRY_CAST(CASE WHEN regexp_full_match(customer_id, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
                     THEN regexp_replace(customer_id, '(?s)^\s*([+-]?)(\d*).*', '\10\2')
                END AS BIGINT) AS customer_number
FROM shop_customers
