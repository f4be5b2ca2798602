-- uses: typed_messages, numbered_customers
SELECT customer_number, count(*) AS message_count,
       sum(if(isfinite(total), total, 0)) AS sales_amount,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM typed_messages ANTI JOIN numbered_customers USING (customer_number)
WHERE is_object
GROUP BY customer_number
