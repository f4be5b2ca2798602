-- uses: typed_messages, numbered_customers
SELECT source, state, count(*) AS order_count, sum(if(isfinite(total), total, 0)) AS sales_amount
FROM typed_messages JOIN numbered_customers USING (customer_number)
WHERE order_id <> '' AND is_last
GROUP BY source, state
