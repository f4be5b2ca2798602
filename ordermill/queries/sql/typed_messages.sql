-- uses: wire_fields
SELECT msg_partition, msg_offset, msg_time, (msg_time AT TIME ZONE 'UTC')::DATE AS msg_date,
       payload, is_object, order_id, product_id, customer_id,
       CASE WHEN regexp_full_match(
                created_at,
                '\s*\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?\s*')
            THEN CASE WHEN regexp_matches(created_at, '(Z|[+-]\d\d:\d\d)\s*$')
                      THEN TRY_CAST(created_at AS TIMESTAMPTZ)
                      ELSE TRY_CAST(created_at AS TIMESTAMP) AT TIME ZONE 'UTC' END
       END AS created_at,
       TRY_CAST(CASE WHEN regexp_full_match(quantity, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
                     THEN regexp_replace(quantity, '(?s)^\s*([+-]?)(\d*).*', '\10\2')
                END AS INTEGER) AS quantity,
       TRY_CAST(regexp_extract(
           COLUMNS(['subtotal', 'discount', 'total', 'tax']),
           '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity)\s*$', 1) AS DOUBLE),
       TRY_CAST(CASE WHEN regexp_full_match(customer_id, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
                     THEN regexp_replace(customer_id, '(?s)^\s*([+-]?)(\d*).*', '\10\2')
                END AS BIGINT) AS customer_number,
       row_number() OVER (
           PARTITION BY order_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
       ) = 1 AS is_last
FROM wire_fields JOIN order_messages USING (msg_partition, msg_offset, msg_time)
