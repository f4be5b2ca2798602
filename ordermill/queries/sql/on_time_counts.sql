-- uses: typed_messages
SELECT coalesce(msg_time <= created_at + INTERVAL 1 HOUR, false) AS on_time,
       count(*) AS message_count
FROM typed_messages
GROUP BY on_time
