-- uses: message_text
WITH objects AS (FROM message_text WHERE json_valid(text) AND regexp_matches(text, '^\s*\{'))
SELECT field_name,
       field_name IN ('order_id', 'created_at', 'discount', 'product_id', 'quantity', 'subtotal',
                      'tax', 'total', 'customer_id') AS in_schema,
       count(*) AS message_count, count(*) / (SELECT count(*) FROM objects) AS message_share,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM (SELECT msg_time, unnest(list_distinct(json_keys(text))) AS field_name FROM objects)
GROUP BY field_name
