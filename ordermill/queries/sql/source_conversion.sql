-- uses: numbered_orders, numbered_customers
WITH members AS (
    SELECT source, count(total) AS orders, coalesce(sum(total), 0) AS amount
    FROM (SELECT DISTINCT source, customer_number FROM numbered_customers)
    LEFT JOIN (FROM numbered_orders WHERE isfinite(total)) USING (customer_number)
    WHERE customer_number IS NOT NULL
    GROUP BY source, customer_number
)
SELECT source, count(*) AS customer_count, count(*) FILTER (orders > 0) AS buyer_count,
       count(*) FILTER (orders > 1) AS repeat_buyer_count,
       buyer_count / customer_count AS buyer_share, avg(amount) AS amount_per_customer
FROM members
GROUP BY source
