-- uses: judged_posts
SELECT request_id, received_at AS posted_at, link_id, normal_url AS url, clean_title AS title
FROM judged_posts
WHERE reject_reason IS NULL
