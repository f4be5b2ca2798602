-- uses: typed_messages
SELECT msg_partition, msg_offset, quantity, subtotal, discount, total, tax FROM typed_messages
