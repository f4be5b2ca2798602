WITH ranked AS (
    SELECT order_id, product_id, total, total::VARCHAR::DECIMAL(30, 2) AS rounded,
           row_number() OVER (PARTITION BY product_id ORDER BY total) AS place,
           count(*) OVER (PARTITION BY product_id) AS n
    FROM stored_orders
    WHERE product_id IS NOT NULL AND isfinite(total)
), quartiles AS (
    SELECT product_id, min(rounded) FILTER (place = ceil(n / 4)) AS low,
           min(rounded) FILTER (place = ceil(3 * n / 4)) AS high
    FROM ranked
    WHERE n >= 20
    GROUP BY product_id
)
SELECT order_id, product_id, total, low::DOUBLE AS lower_quartile, high::DOUBLE AS upper_quartile,
       if(rounded > high, 'high', 'low') AS side
FROM ranked JOIN quartiles USING (product_id)
WHERE rounded NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
