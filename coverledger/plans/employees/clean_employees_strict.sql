WITH kept AS (
    SELECT min(file_pos) AS file_pos, person_id, full_name, title, email, filled_ein, start_date,
           start_ts, notes
    FROM employees
    WHERE error_count = 0
    GROUP BY ALL
)
SELECT k.file_pos, k.person_id, k.full_name,
       coalesce(k.title, earlier.title, later.title) AS title, k.email,
       k.filled_ein AS company_ein, k.start_ts AS start_date, k.notes
FROM kept k
ASOF LEFT JOIN (FROM kept WHERE title IS NOT NULL) earlier
    ON k.full_name = earlier.full_name AND k.file_pos > earlier.file_pos
ASOF LEFT JOIN (FROM kept WHERE title IS NOT NULL) later
    ON k.full_name = later.full_name AND k.file_pos < later.file_pos
