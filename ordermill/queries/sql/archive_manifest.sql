SELECT coalesce(strftime(created_at AT TIME ZONE 'UTC', '%Y-%m'), 'undated') AS archive_month,
       count(*) AS order_count, min(created_at) AS first_order_at, max(created_at) AS last_order_at,
       sum(if(isfinite(total), total, 0)) AS sales_amount
FROM stored_orders
GROUP BY archive_month
