SELECT person_id, change_id, full_name, title, email, company_ein, start_date, is_deleted,
       updated_at,
       (SELECT count(DISTINCT change_id) FROM employee_changes c
        WHERE c.person_id = l.person_id) AS change_count
FROM latest_changes l
