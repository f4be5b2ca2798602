-- uses: numbered_orders
WITH cohorts AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_number) AS cohort_month
    FROM numbered_orders
    WHERE isfinite(total) AND customer_number IS NOT NULL AND created_at IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_number) AS cohort_size FROM cohorts GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_number) AS buyer_count,
       buyer_count / cohort_size AS retention, sum(total) AS sales_amount
FROM cohorts JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
