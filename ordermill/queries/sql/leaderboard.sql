-- uses: accepted_posts, link_points
WITH scored AS (
    SELECT link_id, url, title, posted_at, coalesce(points, 0) AS points
    FROM accepted_posts LEFT JOIN link_points USING (link_id)
    QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY posted_at, request_id) = 1
)
SELECT link_id, row_number() OVER (ORDER BY points DESC, posted_at, link_id) AS link_rank,
       url, title, posted_at, points, points || if(points = 1, ' point', ' points') AS score_label
FROM scored
