WITH steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER in_order - 1 AS skipped,
           msg_time < lag(msg_time) OVER in_order AS time_falls
    FROM order_messages
    WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT msg_partition, count(*) AS message_count,
       sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (skipped > 0) AS gap_count,
       sum(coalesce(skipped, 0))::BIGINT AS missing_offsets,
       count(*) FILTER (time_falls) AS time_reversals
FROM steps
GROUP BY msg_partition
