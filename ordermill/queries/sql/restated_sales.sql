-- uses: numbered_orders, numbered_customers, refreshed_customers
WITH members AS (
    SELECT customer_number, source, state, false AS is_after FROM numbered_customers
    UNION ALL
    SELECT customer_number, source, state, true FROM refreshed_customers
)
SELECT source, state,
       count(*) FILTER (NOT is_after) AS orders_before,
       sum(if(is_after, 0, total)) AS amount_before,
       count(*) FILTER (is_after) AS orders_after,
       sum(if(is_after, total, 0)) AS amount_after
FROM numbered_orders JOIN members USING (customer_number)
WHERE isfinite(total)
GROUP BY source, state
