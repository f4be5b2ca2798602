-- uses: message_text
WITH objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
                   THEN regexp_replace(text, '(\w"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g')
              END AS object
    FROM message_text
), picked AS (
    SELECT *, [
        CASE WHEN json_type(object -> name) IN ('OBJECT', 'ARRAY') THEN text ->> name
             WHEN (object -> name)::VARCHAR <> 'NaN' THEN object ->> name END
        FOR name IN ['order_id', 'created_at', 'discount', 'product_id', 'quantity', 'subtotal',
                     'tax', 'total', 'customer_id']
    ] AS field
    FROM objects
)
SELECT msg_partition, msg_offset, msg_time, object IS NOT NULL AS is_object,
       field[1] AS order_id, field[2] AS created_at, field[3] AS discount, field[4] AS product_id,
       field[5] AS quantity, field[6] AS subtotal, field[7] AS tax, field[8] AS total,
       field[9] AS customer_id
FROM picked
