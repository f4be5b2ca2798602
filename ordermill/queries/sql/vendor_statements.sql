-- uses: numbered_orders
WITH months AS (
    SELECT vendor, order_month, count(*) AS order_count,
           sum(coalesce(quantity, 0))::BIGINT AS units, sum(total) AS sales_amount,
           sum(if(isfinite(discount), discount, 0)) AS discount_amount,
           sum(if(isfinite(tax), tax, 0)) AS tax_amount
    FROM numbered_orders LEFT JOIN products USING (product_id)
    WHERE isfinite(total) AND order_month IS NOT NULL
    GROUP BY vendor, order_month
)
SELECT this.*, previous.sales_amount AS previous_amount
FROM months AS this
LEFT JOIN months AS previous
    ON previous.vendor IS NOT DISTINCT FROM this.vendor
    AND previous.order_month + INTERVAL 1 MONTH = this.order_month
