SELECT file_pos, person_id, nullif(full_name, '') AS full_name, nullif(title, '') AS title,
       nullif(email, '') AS email, nullif(company_ein, '') AS company_ein,
       nullif(start_date, '') AS start_date, nullif(notes, '') AS notes
FROM employees_raw
