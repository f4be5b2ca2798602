-- uses: enriched_orders
SELECT source, state, sum(total) AS total_sum_amount FROM enriched_orders GROUP BY source, state
