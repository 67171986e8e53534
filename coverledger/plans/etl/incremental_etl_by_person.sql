WITH taken AS (
    SELECT 1::BIGINT AS run_no, * FROM employees WHERE received_at < '2024-01-01'
    UNION ALL
    SELECT 2, * FROM employees WHERE received_at < '2025-01-01'
    UNION ALL
    SELECT 3, e.*
    FROM employees e, (SELECT max(start_ts) AS mark FROM employees WHERE received_at < '2025-01-01')
    WHERE mark IS NULL OR start_ts > mark
), by_name AS (
    SELECT *, if(full_name IS NULL, title, last_value(title IGNORE NULLS)
                 OVER (PARTITION BY run_no, full_name ORDER BY file_pos)) AS earlier_title
    FROM taken
)
SELECT person_id, min(run_no) OVER (PARTITION BY person_id) AS first_run, run_no AS last_run,
       file_pos, full_name,
       last_value(earlier_title IGNORE NULLS)
           OVER (PARTITION BY run_no ORDER BY file_pos DESC) AS title,
       email, filled_ein AS company_ein, start_ts AS start_date, notes, industry, revenue, headcount
FROM by_name LEFT JOIN company_attributes a ON a.company_ein = filled_ein
QUALIFY person_id IS NOT NULL
    AND row_number() OVER (PARTITION BY person_id ORDER BY run_no DESC, file_pos DESC) = 1
