-- uses: accepted_posts
SELECT DISTINCT url, link_id FROM accepted_posts
