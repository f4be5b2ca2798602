-- uses: vote_verdicts
SELECT request_id, reject_reason, link_id, '{"ID":' || link_id || '}' AS payload FROM vote_verdicts
