-- uses: numbered_orders, numbered_customers
SELECT source, order_date, count(*) AS order_count, sum(total) AS sales_amount,
       sum(sum(total)) OVER (by_day RANGE INTERVAL 6 DAY PRECEDING) AS week_amount,
       sum(sum(total)) OVER by_day AS running_amount
FROM numbered_orders JOIN numbered_customers USING (customer_number)
WHERE isfinite(total) AND order_date IS NOT NULL
GROUP BY source, order_date
WINDOW by_day AS (PARTITION BY source ORDER BY order_date)
