WITH matched AS (
    SELECT file_name, line_no, regexp_extract(
        line,
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?[+-]\d\d:\d\d) level=([^ ]+) '
        || 'method=([^ ]+) url=([^ ]+) status=(\d{3}) duration=(\d{1,12})ms$',
        ['ts', 'level', 'method', 'url', 'status', 'duration']
    ) AS field
    FROM access_log_lines
)
SELECT file_name, line_no, TRY_CAST(field.ts AS TIMESTAMPTZ) AS ts,
       field.level, field.method, field.url, TRY_CAST(field.status AS INTEGER) AS status,
       TRY_CAST(field.duration AS BIGINT) AS duration_ms
FROM matched
WHERE ts IS NOT NULL
