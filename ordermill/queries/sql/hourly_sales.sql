-- uses: typed_messages, numbered_customers
SELECT time_bucket(INTERVAL 1 HOUR, message.created_at) AS hour_start, source, state,
       count(*) AS order_count, sum(if(isfinite(total), total, 0)) AS sales_amount
FROM typed_messages AS message JOIN numbered_customers USING (customer_number)
WHERE msg_time <= message.created_at + INTERVAL 1 HOUR
GROUP BY ALL
