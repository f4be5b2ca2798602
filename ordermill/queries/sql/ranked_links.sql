-- uses: decoded_responses
SELECT response_id, link_rank, coalesce((link ->> 'ID')::BIGINT, 0) AS link_id,
       coalesce((link ->> 'Points')::BIGINT, 0) AS points,
       coalesce(link ->> 'URL', '') AS url, coalesce(link ->> 'Title', '') AS title,
       points || if(points = 1, ' point', ' points') AS score_label
FROM (
    SELECT response_id, unnest(links) AS link, generate_subscripts(links, 1) AS link_rank
    FROM decoded_responses
    WHERE route = '/' AND condition = 'ok'
)
