-- uses: decoded_responses
SELECT backend, (received_at AT TIME ZONE 'UTC')::DATE AS response_date, count(*) AS call_count,
       count(*) FILTER (condition = 'ok') AS ok_count,
       count(*) FILTER (condition = 'unreachable') AS unreachable_count,
       count(*) FILTER (condition = 'failed') AS failed_count,
       count(*) FILTER (condition = 'undecodable') AS undecodable_count,
       ok_count / call_count AS ok_share
FROM decoded_responses
GROUP BY backend, response_date
