-- uses: wire_fields
SELECT order_id, created_at, product_id, quantity, subtotal, discount, total, tax, customer_id
FROM wire_fields
