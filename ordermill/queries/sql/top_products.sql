SELECT category,
       row_number() OVER (
           PARTITION BY category ORDER BY round(sum(total), 2) DESC, product_id
       )::INTEGER AS sales_rank,
       product_id, title, count(*) AS order_count, sum(coalesce(quantity, 0))::BIGINT AS units,
       sum(total) AS sales_amount,
       sum(total) / nullif(sum(sum(total)) OVER (PARTITION BY category), 0) AS category_share
FROM stored_orders JOIN products USING (product_id)
WHERE isfinite(total)
GROUP BY category, product_id, title
QUALIFY sales_rank <= 10
