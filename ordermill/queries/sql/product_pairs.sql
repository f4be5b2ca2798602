-- uses: numbered_orders
WITH steps AS (
    SELECT customer_number, product_id, lead(product_id) OVER in_order AS next_product_id
    FROM numbered_orders
    WHERE customer_number IS NOT NULL AND created_at IS NOT NULL AND product_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_number ORDER BY created_at, order_id)
)
SELECT product_id, next_product_id, count(*) AS step_count,
       count(DISTINCT customer_number) AS buyer_count,
       count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS step_share
FROM steps
WHERE product_id <> next_product_id
GROUP BY product_id, next_product_id
