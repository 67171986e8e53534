SELECT row_id, person_id, full_name, filled_title AS title, email, filled_ein AS company_ein,
       start_ts AS start_date, notes, industry, revenue, headcount
FROM filled_employees LEFT JOIN company_attributes a ON a.company_ein = filled_ein
