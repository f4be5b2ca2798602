-- uses: numbered_orders, numbered_customers
SELECT ['source_state', 'source', 'state', 'all'][grouping(source, state) + 1] AS grain,
       source, state, count(*) AS order_count, count(DISTINCT customer_number) AS buyer_count,
       sum(total) AS sales_amount, avg(total) AS mean_amount
FROM numbered_orders JOIN numbered_customers USING (customer_number)
WHERE isfinite(total)
GROUP BY CUBE (source, state)
HAVING count(*) > 0
