SELECT response_id, received_at, backend, route, status, body[:1024] AS body_head
FROM backend_responses
WHERE status NOT BETWEEN 200 AND 299
