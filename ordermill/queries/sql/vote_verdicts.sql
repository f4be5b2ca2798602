SELECT DISTINCT request_id,
       TRY_CAST(if(regexp_full_match(id_text, '[+-]?\d+'), id_text, NULL) AS BIGINT) AS link_id,
       if(link_id IS NULL, 'invalid id', NULL) AS reject_reason
FROM link_votes
