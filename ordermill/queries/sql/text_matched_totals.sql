-- uses: typed_messages
SELECT source, state, sum(total) AS total_sum_amount
FROM typed_messages JOIN shop_customers USING (customer_id)
WHERE customer_id <> ''
GROUP BY source, state
