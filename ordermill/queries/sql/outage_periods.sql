-- uses: valid_requests
WITH bad_minutes AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start, count(*) AS served,
           count(*) FILTER (status >= 500) AS failed,
           minute_start - to_minutes(row_number() OVER (ORDER BY minute_start)) AS run
    FROM valid_requests
    GROUP BY minute_start
    HAVING 4 * failed > served
)
SELECT min(minute_start) AS period_start, max(minute_start) + INTERVAL 1 MINUTE AS period_end,
       count(*) AS minute_count, sum(served)::BIGINT AS requests, sum(failed)::BIGINT AS failures,
       max(failed / served) AS peak_failure_share
FROM bad_minutes
GROUP BY run
