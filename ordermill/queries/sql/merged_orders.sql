-- uses: last_arrivals
SELECT *, if(order_id IN (SELECT order_id FROM stored_orders), 'updated', 'inserted') AS outcome
FROM last_arrivals
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM stored_orders ANTI JOIN last_arrivals USING (order_id)
