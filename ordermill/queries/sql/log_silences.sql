-- uses: valid_requests
WITH gaps AS (
    SELECT file_name, lag(ts) OVER (PARTITION BY file_name ORDER BY ts) AS silence_start,
           ts AS silence_end
    FROM valid_requests
    QUALIFY silence_end > silence_start + INTERVAL 300 SECOND
)
SELECT *, (epoch_us(silence_end) - epoch_us(silence_start)) / 1e6 AS silence_seconds, (
    SELECT count(*)
    FROM valid_requests AS other
    WHERE other.file_name <> gaps.file_name AND ts > silence_start AND ts < silence_end
) AS other_requests
FROM gaps
