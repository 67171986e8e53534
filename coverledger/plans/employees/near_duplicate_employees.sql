-- DuckDB's levenshtein counts bytes, so each pair is first rewritten in one-byte letters.
WITH pairs AS (
    SELECT a.person_id AS person_id_a, b.person_id AS person_id_b,
           regexp_extract_all(lower(a.full_name), '(?s).') AS letters_a,
           regexp_extract_all(lower(b.full_name), '(?s).') AS letters_b,
           list_sort(list_distinct(letters_a || letters_b)) AS alphabet
    FROM employees a JOIN employees b USING (company_ein, start_day)
    WHERE a.person_id < b.person_id AND a.full_name IS NOT NULL AND b.full_name IS NOT NULL
)
SELECT person_id_a, person_id_b,
       min(levenshtein(
           coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN letters_a], ''), ''),
           coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN letters_b], ''), '')
       )) AS name_distance
FROM pairs
GROUP BY ALL
HAVING name_distance <= 2
