-- uses: accepted_posts, judged_votes
SELECT post.request_id, post.link_id, posted_at, count(received_at) AS early_votes,
       min(received_at) AS first_vote_at
FROM accepted_posts AS post
LEFT JOIN judged_votes AS vote
    ON vote.link_id = post.link_id
    AND received_at >= posted_at AND received_at < posted_at + INTERVAL 1 HOUR
GROUP BY ALL
