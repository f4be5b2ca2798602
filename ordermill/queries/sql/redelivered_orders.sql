-- uses: typed_messages
SELECT order_id, count(*) AS message_count, count(DISTINCT payload) AS distinct_payloads,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       sum(if(isfinite(total) AND NOT is_last, total, 0)) AS excess_amount
FROM typed_messages
WHERE order_id <> ''
GROUP BY order_id
HAVING count(*) > 1
