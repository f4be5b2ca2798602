-- uses: typed_messages, numbered_customers
SELECT msg_partition, msg_offset, order_id, typed_messages.created_at, product_id, quantity, total,
       customer_number, source, state
FROM typed_messages JOIN numbered_customers USING (customer_number)
