SELECT file_pos, min(run_no)::BIGINT AS first_run, person_id, filled_ein AS company_ein,
       industry, revenue, headcount
FROM employees
JOIN (VALUES (1, 1), (2, 3)) runs(run_no, allowed_calls) ON true
LEFT JOIN company_attributes a ON a.company_ein = filled_ein AND a.attempt <= allowed_calls
GROUP BY ALL
