-- uses: typed_messages
SELECT msg_date,
       CASE WHEN created_at IS NULL THEN 'undated'
            WHEN msg_time < created_at THEN 'early'
            WHEN msg_time <= created_at + INTERVAL 60 SECOND THEN 'minute'
            WHEN msg_time <= created_at + INTERVAL 1 HOUR THEN 'hour'
            WHEN msg_time <= created_at + INTERVAL 24 HOUR THEN 'day'
            ELSE 'longer'
       END AS delay_band,
       count(*) AS message_count,
       count(*) / sum(count(*)) OVER (PARTITION BY msg_date) AS day_share,
       sum(if(isfinite(total), total, 0)) AS sales_amount
FROM typed_messages
GROUP BY msg_date, delay_band
