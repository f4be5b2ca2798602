WITH parsed AS (
    SELECT *, TRY_CAST(decode(body, 'replace') AS JSON) AS document,
           json_extract(document, '$.Links[*]') AS links
    FROM backend_responses
), checked AS (
    SELECT *,
           json_type(document) = 'OBJECT'
           AND coalesce(json_type(document, '$.Links'), 'NULL') IN ('NULL', 'ARRAY')
           AND NOT list_contains([
               json_type(link) IN ('NULL', 'OBJECT')
               AND json_type(link, '$.ID') IN ('NULL', 'BIGINT', 'UBIGINT')
               AND json_type(link, '$.Rank') IN ('NULL', 'BIGINT', 'UBIGINT')
               AND json_type(link, '$.Points') IN ('NULL', 'BIGINT', 'UBIGINT')
               AND json_type(link, '$.URL') IN ('NULL', 'VARCHAR')
               AND json_type(link, '$.Title') IN ('NULL', 'VARCHAR')
               FOR link IN links
           ], false) AS is_decodable
    FROM parsed
)
SELECT response_id, received_at, backend, route, links,
       CASE WHEN status IS NULL THEN 'unreachable'
            WHEN status NOT BETWEEN 200 AND 299 THEN 'failed'
            WHEN route = '/' AND is_decodable IS NOT true THEN 'undecodable'
            ELSE 'ok'
       END AS condition
FROM checked
