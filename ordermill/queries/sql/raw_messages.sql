SELECT msg_partition, msg_offset, msg_time, payload FROM order_messages
