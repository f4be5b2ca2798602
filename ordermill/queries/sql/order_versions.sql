-- uses: typed_messages
WITH marked AS (
    SELECT *, (created_at, product_id, quantity,
               subtotal, discount, total, tax, customer_id) AS content,
           content IS DISTINCT FROM lag(content) OVER in_order AS is_change
    FROM typed_messages
    WHERE order_id <> ''
    WINDOW in_order AS (PARTITION BY order_id ORDER BY msg_time, msg_partition, msg_offset)
), numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER in_order AS version_no
    FROM marked
    WINDOW in_order AS (PARTITION BY order_id ORDER BY msg_time, msg_partition, msg_offset)
)
SELECT order_id, created_at, product_id, quantity, subtotal, discount, total, tax, customer_id,
       version_no, min(msg_time) AS valid_from,
       lead(min(msg_time)) OVER (PARTITION BY order_id ORDER BY version_no) AS valid_to,
       count(*) AS deliveries
FROM numbered
GROUP BY order_id, created_at, product_id, quantity, subtotal, discount, total, tax, customer_id,
         version_no
