-- uses: accepted_posts, link_points
SELECT link_id, url, count(*) AS post_count, min(posted_at) AS first_posted_at,
       count(*) OVER (PARTITION BY link_id) AS url_count, coalesce(points, 0) AS shared_votes
FROM accepted_posts LEFT JOIN link_points USING (link_id)
GROUP BY link_id, url, points
QUALIFY url_count > 1
