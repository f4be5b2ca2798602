-- uses: normal_urls
SELECT DISTINCT request_id, received_at, normal_url,
       regexp_replace(coalesce(title, ''),
                      '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS clean_title,
       coalesce(problem, if(clean_title = '', 'empty title', NULL)) AS reject_reason,
       ('0x' || sha1(normal_url)[:4])::BIGINT AS link_id
FROM link_submissions JOIN normal_urls USING (request_id)
