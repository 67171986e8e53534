WITH counts AS (
    SELECT file_name, count(*) AS data_lines, min(line_no) FILTER (NOT well_formed) AS bad_line
    FROM file_records
    GROUP BY ALL
)
SELECT file_name, regexp_replace(file_name, '[^\pL\pN_]+', '_', 'g') AS table_name,
       CASE WHEN header IS NULL
              OR len(list_distinct([lower(n) FOR n IN clean_names])) < len(header) THEN 'bad_header'
            WHEN data_lines IS NULL THEN 'no_rows'
            WHEN bad_line IS NOT NULL THEN 'bad_rows'
            ELSE 'loaded' END AS status,
       if(status = 'loaded', data_lines, 0) AS row_count,
       CASE WHEN status = 'bad_rows' THEN bad_line END AS first_bad_line
FROM file_headers LEFT JOIN counts USING (file_name)
