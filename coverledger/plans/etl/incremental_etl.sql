-- The third run can only repeat the second, so it adds nothing.
WITH first_input AS (
    FROM employees WHERE received_at < '2025-01-01'
), taken AS (
    SELECT 1 AS run_no, * REPLACE (row_number() OVER (ORDER BY file_pos) - 1 AS row_id)
    FROM first_input
    UNION ALL
    SELECT 2, e.* FROM employees e, (SELECT max(start_ts) AS mark FROM first_input)
    WHERE mark IS NULL OR start_ts > mark
), by_name AS (
    SELECT *, if(full_name IS NULL, title, last_value(title IGNORE NULLS)
                 OVER (PARTITION BY run_no, full_name ORDER BY file_pos)) AS earlier_title
    FROM taken
)
SELECT DISTINCT file_pos, row_id, person_id, full_name,
       last_value(earlier_title IGNORE NULLS)
           OVER (PARTITION BY run_no ORDER BY file_pos DESC) AS title,
       email, filled_ein AS company_ein, start_ts AS start_date, notes, industry, revenue, headcount
FROM by_name LEFT JOIN company_attributes a ON a.company_ein = filled_ein
