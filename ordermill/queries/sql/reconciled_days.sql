-- uses: typed_messages, numbered_customers
WITH listed AS (
    SELECT customer_number, count(*) AS listings FROM numbered_customers GROUP BY customer_number
), messages AS (
    SELECT msg_date, is_last, if(isfinite(total), total, 0) AS amount,
           coalesce(listings, 0) AS matches, coalesce(order_id, '') <> '' AS has_id
    FROM typed_messages LEFT JOIN listed USING (customer_number)
)
SELECT msg_date, count(*) AS message_count, sum(amount) AS received_amount,
       sum(if(matches = 0, amount, 0)) AS unmatched_amount,
       sum(amount * greatest(matches - 1, 0)) AS multiplied_amount,
       sum(amount * matches) AS reported_amount,
       sum(if(has_id, 0, amount)) AS keyless_amount,
       sum(if(has_id AND NOT is_last, amount, 0)) AS superseded_amount,
       sum(if(has_id AND is_last, amount, 0)) AS stored_amount
FROM messages
GROUP BY msg_date
