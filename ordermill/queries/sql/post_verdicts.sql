-- uses: judged_posts
SELECT request_id, reject_reason FROM judged_posts
