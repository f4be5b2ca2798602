-- uses: typed_messages, numbered_customers
WITH batched AS (
    SELECT *, dense_rank() OVER (ORDER BY msg_date) - 1 AS batch_id FROM typed_messages
)
SELECT source, state,
       sum(sum(total)) OVER (PARTITION BY source, state ORDER BY batch_id) AS total_sum_amount,
       (msg_date + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS processed_at, batch_id
FROM batched JOIN numbered_customers USING (customer_number)
GROUP BY source, state, msg_date, batch_id
