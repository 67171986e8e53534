SELECT min(file_pos) AS file_pos, person_id, full_name, title, email, company_ein, start_date,
       notes, count(*) AS copies
FROM employees_raw
GROUP BY ALL
