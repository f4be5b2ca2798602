-- uses: judged_votes
SELECT link_id, count(*) AS points, min(received_at) AS first_vote_at,
       max(received_at) AS last_vote_at
FROM judged_votes
WHERE reject_reason IS NULL
GROUP BY link_id
