-- The lines after each header, less those whose fields are all empty.
SELECT file_name, line_no, fields, header, coalesce(len(fields) = len(header), false) AS well_formed
FROM split_lines JOIN file_headers USING (file_name)
WHERE NOT is_header AND (fields IS NULL OR list_max(fields) <> '')
