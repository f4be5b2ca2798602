-- uses: merged_orders, typed_messages
SELECT merged_orders.* EXCLUDE (outcome),
       CASE WHEN last_date >= DATE '2025-03-08' THEN 'stream'
            WHEN last_date IS NOT NULL THEN 'merge' ELSE 'seed'
       END AS written_by
FROM merged_orders
LEFT JOIN (SELECT order_id, max(msg_date) AS last_date FROM typed_messages GROUP BY order_id)
USING (order_id)
