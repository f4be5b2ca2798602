-- uses: wire_fields, typed_messages
WITH judged AS (
    SELECT msg_date, unnest([
        ('order_id', sent.order_id, true),
        ('created_at', sent.created_at, typed.created_at IS NOT NULL),
        ('discount', sent.discount, isfinite(typed.discount)),
        ('product_id', sent.product_id, true),
        ('quantity', sent.quantity, typed.quantity IS NOT NULL),
        ('subtotal', sent.subtotal, isfinite(typed.subtotal)),
        ('tax', sent.tax, isfinite(typed.tax)),
        ('total', sent.total, isfinite(typed.total)),
        ('customer_id', sent.customer_id, customer_number IS NOT NULL)
    ]) AS field
    FROM wire_fields AS sent JOIN typed_messages AS typed USING (msg_partition, msg_offset)
    WHERE sent.is_object
)
SELECT msg_date, field[1] AS field_name,
       count(*) FILTER (coalesce(field[2], '') = '') AS missing_count,
       count(*) FILTER (field[2] <> '' AND field[3] IS NOT true) AS unusable_count,
       count(*) FILTER (field[2] <> '' AND field[3]) AS usable_count
FROM judged
GROUP BY ALL
