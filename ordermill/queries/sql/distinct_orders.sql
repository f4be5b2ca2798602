-- uses: typed_messages
SELECT DISTINCT ON (payload) order_id, total FROM typed_messages WHERE order_id <> ''
