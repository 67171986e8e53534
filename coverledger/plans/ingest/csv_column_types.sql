WITH header_fields AS (
    SELECT file_name, generate_subscripts(header, 1) AS column_no FROM file_headers
), typed AS (
    SELECT file_name, column_no, line_no, fields[column_no] AS written,
           CASE WHEN regexp_full_match(trim(written, ' '), '[+-]?\d+') THEN 1
                WHEN regexp_full_match(trim(written, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN 2
                WHEN written <> '' THEN 3 END AS width
    FROM header_fields LEFT JOIN (FROM file_records WHERE well_formed) USING (file_name)
)
SELECT file_name, column_no, count(width) AS value_count,
       ['INTEGER', 'REAL', 'TEXT'][coalesce(first(width ORDER BY line_no), 3)] AS first_row_type,
       ['INTEGER', 'REAL', 'TEXT'][coalesce(max(width), 3)] AS column_type
FROM typed
GROUP BY file_name, column_no
