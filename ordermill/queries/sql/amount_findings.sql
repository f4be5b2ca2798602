WITH checked AS (
    SELECT order_id, customer_id, if(isfinite(total), total, NULL) AS total,
           CASE WHEN isfinite(subtotal) AND isfinite(tax) AND isfinite(coalesce(discount, 0))
                THEN subtotal - coalesce(discount, 0) + tax
           END AS expected_total
    FROM stored_orders
)
SELECT order_id, customer_id,
       CASE WHEN total IS NULL THEN 'no total'
            WHEN expected_total IS NULL THEN 'no basis'
            WHEN abs(total - expected_total) > 0.015 THEN 'mismatch'
       END AS finding,
       total, expected_total
FROM checked
WHERE finding IS NOT NULL
