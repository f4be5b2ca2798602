-- DuckDB puts '?' for an invalid byte, so real question marks travel as U+FFFF meanwhile.
SELECT msg_partition, msg_offset, msg_time,
       translate(decode(replace(payload::VARCHAR, '?', '\xEF\xBF\xBF')::BLOB, 'replace'),
                 '?' || chr(65535), chr(65533) || '?') AS text
FROM order_messages
