-- uses: typed_messages, dead_letters
SELECT order_id, created_at, product_id, quantity,
       if(isfinite(subtotal), subtotal, NULL) AS subtotal,
       if(isfinite(discount), discount, NULL) AS discount,
       total, if(isfinite(tax), tax, NULL) AS tax, customer_id
FROM typed_messages ANTI JOIN dead_letters USING (msg_partition, msg_offset)
