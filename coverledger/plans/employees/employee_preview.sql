SELECT row_id, person_id, full_name, title, email, company_ein, start_date, notes
FROM employees
WHERE row_id < 5
