SELECT md5(concat(length(person_id::VARCHAR), ':', person_id)) AS employee_key, person_id,
       full_name, title, filled_ein AS company_ein, start_day AS start_date,
       DATE '2026-01-01' - start_day AS tenure_days, industry, revenue, headcount
FROM people LEFT JOIN company_attributes a ON a.company_ein = filled_ein
