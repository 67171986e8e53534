WITH pieces AS (
    SELECT file_pos, unnest(string_split(notes, ';')) AS piece,
           generate_subscripts(string_split(notes, ';'), 1) AS piece_no
    FROM employees_raw
)
SELECT file_pos, lower(trim(split_part(piece, ':', 1), ' ')) AS field_name,
       nullif(trim(piece[strpos(piece, ':') + 1:], ' '), '') AS field_value,
       CASE WHEN lower(field_value) IN ('yes', 'y', 'true', '1') THEN true
            WHEN lower(field_value) IN ('no', 'n', 'false', '0') THEN false END AS flag_value
FROM pieces
WHERE contains(piece, ':') AND field_name <> ''
QUALIFY piece_no = max(piece_no) OVER (PARTITION BY file_pos, field_name)
