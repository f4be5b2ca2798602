-- uses: judged_posts, judged_votes
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS request_date, route,
       coalesce(reject_reason, 'accepted') AS outcome, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY request_date, route) AS route_share
FROM (
    SELECT received_at, reject_reason, '/post' AS route FROM judged_posts
    UNION ALL
    SELECT received_at, reject_reason, '/vote' FROM judged_votes
)
GROUP BY request_date, route, outcome
