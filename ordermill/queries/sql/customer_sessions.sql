-- uses: typed_messages
WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM typed_messages
    WHERE customer_number IS NOT NULL AND msg_time <= created_at + INTERVAL 1 HOUR
    WINDOW in_order AS (PARTITION BY customer_number ORDER BY created_at)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_order AS session_no
    FROM marked
    WINDOW in_order AS (PARTITION BY customer_number ORDER BY created_at)
)
SELECT customer_number, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS message_count, sum(if(isfinite(total), total, 0)) AS sales_amount
FROM numbered
GROUP BY customer_number, session_no
