-- uses: numbered_orders
SELECT customer_number, count(*) AS order_count, count(DISTINCT product_id) AS product_count,
       sum(total) AS sales_amount, min(created_at) AS first_order_at,
       max(created_at) AS last_order_at,
       rank() OVER (ORDER BY round(sum(total), 2) DESC) AS value_rank
FROM numbered_orders
WHERE isfinite(total) AND customer_number IS NOT NULL
GROUP BY customer_number
