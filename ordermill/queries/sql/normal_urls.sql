WITH trimmed AS (
    SELECT DISTINCT request_id,
           regexp_replace(coalesce(url, ''),
                          '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS url
    FROM link_submissions
), split AS (
    SELECT request_id, url,
           split_part(url, '#', 1) AS before_fragment,
           url[length(before_fragment) + 2:] AS fragment,
           split_part(before_fragment, '?', 1) AS before_query,
           before_fragment[length(before_query) + 1:] AS query,
           regexp_extract(before_query, '^[A-Za-z][A-Za-z0-9+.-]*:') AS scheme,
           before_query[length(scheme) + 1:] AS rest,
           scheme <> '' AND rest NOT LIKE '/%' AS is_opaque,
           regexp_extract(rest, '^//([^/]*)', 1) AS host,
           if(is_opaque, '', regexp_replace(rest, '^//[^/]*', '')) AS path
    FROM trimmed
), judged AS (
    SELECT *,
           CASE WHEN url = '' THEN 'empty url'
                WHEN regexp_matches(before_fragment, '[\x00-\x1f\x7f]')
                  OR scheme = '' AND contains(split_part(rest, '/', 1), ':')
                  OR regexp_matches(host, '[ %]')
                  OR regexp_matches(regexp_extract(
                         regexp_replace(host, '(^|@)\[[^\]@]*\]', '\1', 'g'), ':([^:@]*)$', 1
                     ), '\D')
                  OR '%' IN regexp_replace(path || '#' || fragment, '%[[:xdigit:]]{2}', '', 'g')
                THEN 'invalid url'
           END AS problem,
           [array_to_string([
                if(regexp_matches(letter, '[ "<>\\^`{|}]|[^\x00-\x7f]'),
                   regexp_replace(hex(letter), '..', '%\0', 'g'), letter)
                FOR letter IN string_split(part, '')
            ], '') FOR part IN [host || path, fragment]] AS escaped
    FROM split
)
SELECT request_id,
       CASE WHEN problem IS NULL
            THEN if(lower(scheme) = 'https:', 'https:', 'http:')
                 || if(is_opaque, rest, '//' || escaped[1])
                 || query || if(fragment = '', '', '#' || escaped[2])
       END AS normal_url,
       problem
FROM judged
