-- Every uploaded line with its unquoted fields, which are null if it breaks the quoting.
WITH texts AS (
    SELECT file_name, line_no, line_text,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM csv_lines
), written AS (
    SELECT *, if(is_header AND starts_with(line_text, chr(65279)), line_text[2:], line_text) || ','
               AS terminated,
           CASE WHEN regexp_full_match(terminated, '(("([^"]|"")*"|[^",]*),)+')
                THEN regexp_extract_all(terminated, '("(?:[^"]|"")*"|[^",]*),', 1) END AS pieces
    FROM texts
)
SELECT file_name, line_no, is_header,
       [if(starts_with(p, '"'), replace(p[2:-2], '""', '"'), p) FOR p IN pieces] AS fields
FROM written
