WITH found AS (
    SELECT file_name, line_no,
           [CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN', 'nan',
                                'None') THEN f END FOR f IN fields] AS tidied,
           [tidied[list_position(header, n)] FOR n IN
               ['person_id', 'full_name', 'title', 'email', 'company_ein', 'start_date', 'notes']
           ] AS texts
    FROM file_records
    WHERE starts_with(file_name, 'employees/') AND well_formed
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_id,
       CASE WHEN regexp_full_match(texts[1], '\d{1,18}') THEN texts[1]::BIGINT END AS person_id,
       texts[2] AS full_name, texts[3] AS title, texts[4] AS email, texts[5] AS company_ein,
       texts[6] AS start_date, texts[7] AS notes
FROM found
