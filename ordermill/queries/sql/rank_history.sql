-- uses: ranked_links
WITH appearances AS (
    SELECT *
    FROM ranked_links JOIN backend_responses USING (response_id)
    WHERE url <> ''
    QUALIFY link_rank = min(link_rank) OVER (PARTITION BY url, response_id)
), moves AS (
    SELECT *, lag(link_rank) OVER (PARTITION BY url ORDER BY received_at, response_id) AS previous
    FROM appearances
)
SELECT url, count(*) AS list_count, min(link_rank) AS best_rank,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       last(link_rank ORDER BY received_at, response_id) AS last_rank,
       last(points ORDER BY received_at, response_id) AS last_points,
       count(*) FILTER (link_rank <> previous) AS rank_changes
FROM moves
GROUP BY url
