-- uses: typed_messages, numbered_customers
SELECT source, state, sum(total) AS total_sum_amount,
       count(*) FILTER (order_id <> '' AND is_last) AS order_count,
       sum(total) FILTER (order_id <> '' AND is_last) AS stored_amount
FROM typed_messages JOIN numbered_customers USING (customer_number)
GROUP BY source, state
