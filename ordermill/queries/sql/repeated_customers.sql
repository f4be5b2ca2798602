-- uses: typed_messages, numbered_customers
WITH repeated AS (
    SELECT customer_number, count(*) AS row_count, count(DISTINCT (source, state)) AS group_count
    FROM numbered_customers
    WHERE customer_number IS NOT NULL
    GROUP BY customer_number
    HAVING count(*) > 1
)
SELECT customer_number, row_count, group_count, count(msg_offset) AS message_count,
       sum(if(isfinite(total), total, 0)) * (row_count - 1) AS excess_amount
FROM repeated LEFT JOIN typed_messages USING (customer_number)
GROUP BY customer_number, row_count, group_count
