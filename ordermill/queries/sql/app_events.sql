WITH pairs AS (
    SELECT file_name, line_no, logged_at,
           regexp_extract_all(line || ' ',
                              '(?s)([^ ="]+=(?:"(?:[^"\\]|\\.)*"|[^ "]*)) ', 1) AS found
    FROM app_log_lines
    WHERE regexp_full_match(line || ' ', '(?s)([^ ="]+=("([^"\\]|\\.)*"|[^ "]*) )+')
), unescaped AS (
    SELECT file_name, line_no, logged_at, place, split_part(pair, '=', 1) AS key,
           pair[length(key) + 2:] AS written,
           if(written NOT LIKE '"%', written, array_to_string([
               CASE letter WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) WHEN '\t' THEN chr(9)
                           ELSE letter[-1] END
               FOR letter IN regexp_extract_all(written[2:-2], '(?s)\\?.')
           ], '')) AS text
    FROM (SELECT *, unnest(found) AS pair, generate_subscripts(found, 1) AS place FROM pairs)
)
SELECT file_name, line_no, logged_at,
       arg_max(text, place) FILTER (key = 'level') AS level,
       arg_max(text, place) FILTER (key = 'msg') AS msg,
       TRY_CAST(
           regexp_extract(arg_max(text, place) FILTER (key = 'status'), '^\d{3}$') AS INTEGER
       ) AS status,
       arg_max(text, place) FILTER (key = 'url') AS url,
       arg_max(text, place) FILTER (key = 'err') AS err,
       arg_max(text, place) FILTER (key = 'body') AS body
FROM unescaped
GROUP BY file_name, line_no, logged_at
