-- uses: outage_periods, app_events
WITH calls AS (
    SELECT period_start, backend, count(*) AS calls,
           count(*) FILTER (status IS NULL OR status NOT BETWEEN 200 AND 299) AS failed
    FROM outage_periods
    JOIN backend_responses ON received_at >= period_start AND received_at < period_end
    GROUP BY ALL
), errors AS (
    SELECT period_start, msg, count(*) AS lines
    FROM outage_periods JOIN app_events ON logged_at >= period_start AND logged_at < period_end
    WHERE lower(level) = 'error'
    GROUP BY ALL
)
SELECT period_start, period_end, requests, failures,
       coalesce(all_calls, 0)::BIGINT AS backend_calls,
       coalesce(all_failed, 0)::BIGINT AS backend_failures, worst_backend,
       coalesce(all_lines, 0)::BIGINT AS error_lines, top_error,
       coalesce(top_lines, 0) AS top_error_lines
FROM outage_periods
LEFT JOIN (
    SELECT period_start, sum(calls) AS all_calls, sum(failed) AS all_failed,
           first(backend ORDER BY failed DESC, backend) FILTER (failed > 0) AS worst_backend
    FROM calls GROUP BY period_start
) USING (period_start)
LEFT JOIN (
    SELECT period_start, sum(lines) AS all_lines, max(lines) FILTER (msg IS NOT NULL) AS top_lines,
           first(msg ORDER BY lines DESC, msg) FILTER (msg IS NOT NULL) AS top_error
    FROM errors GROUP BY period_start
) USING (period_start)
