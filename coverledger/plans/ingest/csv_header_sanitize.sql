WITH header_fields AS (
    SELECT file_name, generate_subscripts(header, 1) AS column_no, unnest(header) AS raw_name,
           unnest(clean_names) AS clean_name
    FROM file_headers
)
SELECT *, count(*) OVER (PARTITION BY file_name, lower(clean_name)) > 1 AS collides
FROM header_fields
