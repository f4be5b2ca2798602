-- uses: typed_messages
SELECT msg_partition, msg_offset,
       order_id, created_at, product_id, quantity, subtotal, discount, total, tax, customer_id
FROM typed_messages
