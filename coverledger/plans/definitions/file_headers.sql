-- The header of every uploaded file.
SELECT file_name, fields AS header,
       [regexp_replace(name, '[^\pL\pN_]+', '_', 'g') FOR name IN fields] AS clean_names
FROM split_lines
WHERE is_header
