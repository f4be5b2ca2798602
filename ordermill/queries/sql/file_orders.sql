WITH split AS (
    SELECT file_name, line_no, [
        nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM order_file_lines
    WHERE line_no <> 1 AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),){9}')
)
SELECT file_name, line_no,
       cells[1] AS order_id, cells[2] AS created_at, cells[3] AS discount, cells[4] AS product_id,
       cells[5] AS quantity, cells[6] AS subtotal, cells[7] AS tax, cells[8] AS total,
       cells[9] AS customer_id
FROM split
