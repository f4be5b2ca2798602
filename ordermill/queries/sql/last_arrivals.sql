-- uses: typed_messages
SELECT order_id, created_at, product_id, quantity, subtotal, discount, total, tax, customer_id
FROM typed_messages
WHERE order_id <> '' AND is_last
