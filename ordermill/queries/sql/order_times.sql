-- uses: wire_fields, typed_messages
SELECT msg_partition, msg_offset, sent.created_at AS created_at_text, typed.created_at
FROM wire_fields AS sent JOIN typed_messages AS typed USING (msg_partition, msg_offset)
