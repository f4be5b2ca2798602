-- uses: vote_verdicts
SELECT DISTINCT request_id, received_at, link_id, reject_reason
FROM link_votes JOIN vote_verdicts USING (request_id)
