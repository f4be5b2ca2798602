-- uses: typed_messages
SELECT msg_partition, msg_offset, msg_time,
       CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty payload'
            WHEN NOT is_object THEN 'not an object'
            WHEN coalesce(order_id, '') = '' THEN 'missing order_id'
            WHEN created_at IS NULL THEN 'bad created_at'
            WHEN quantity IS NULL THEN 'bad quantity'
            WHEN total IS NULL OR NOT isfinite(total) THEN 'bad total'
            WHEN customer_number IS NULL THEN 'bad customer_id'
       END AS reason,
       payload
FROM typed_messages
WHERE reason IS NOT NULL
