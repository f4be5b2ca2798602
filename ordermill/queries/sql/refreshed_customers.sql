-- uses: customer_exports, numbered_customers
SELECT customer_number, full_name, source, state, created_at,
       CASE count(file_name) OVER customer
            WHEN 0 THEN 'kept' WHEN count(*) OVER customer THEN 'inserted' ELSE 'updated'
       END AS outcome
FROM (FROM customer_exports UNION ALL BY NAME FROM numbered_customers)
WHERE customer_number IS NOT NULL
WINDOW customer AS (PARTITION BY customer_number)
QUALIFY row_number() OVER (
    customer ORDER BY file_name DESC NULLS LAST, line_no DESC, created_at DESC NULLS LAST,
                      source NULLS LAST, state NULLS LAST, full_name NULLS LAST
) = 1
