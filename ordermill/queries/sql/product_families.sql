-- uses: product_pairs
WITH RECURSIVE weights AS (
    SELECT one, other, sum(step_count) AS weight,
           sum(sum(step_count)) OVER (PARTITION BY one) AS traffic,
           sum(sum(step_count)) OVER (PARTITION BY other) AS other_traffic
    FROM (
        SELECT product_id AS one, next_product_id AS other, step_count FROM product_pairs
        UNION ALL
        SELECT next_product_id, product_id, step_count FROM product_pairs
    )
    GROUP BY one, other
), reachable AS (
    SELECT one AS product_id, one AS reached FROM weights
    UNION
    SELECT product_id, other
    FROM reachable JOIN weights ON one = reached
    WHERE weight >= 2 AND 20 * weight >= greatest(traffic, other_traffic)
)
SELECT product_id, min(reached) AS family_id, count(*) AS family_size
FROM reachable
GROUP BY product_id
