WITH split AS (
    SELECT file_name, line_no, [
        nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM customer_file_lines
    WHERE line_no <> 1 AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),){5}')
)
SELECT file_name, line_no,
       TRY_CAST(CASE WHEN regexp_full_match(cells[1], '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
                     THEN regexp_replace(cells[1], '(?s)^\s*([+-]?)(\d*).*', '\10\2')
                END AS BIGINT) AS customer_number,
       cells[2] AS full_name, cells[3] AS source, cells[4] AS state,
       CASE WHEN regexp_full_match(
                cells[5],
                '\s*\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?\s*')
            THEN CASE WHEN regexp_matches(cells[5], '(Z|[+-]\d\d:\d\d)\s*$')
                      THEN TRY_CAST(cells[5] AS TIMESTAMPTZ)
                      ELSE TRY_CAST(cells[5] AS TIMESTAMP) AT TIME ZONE 'UTC' END
       END AS created_at
FROM split
