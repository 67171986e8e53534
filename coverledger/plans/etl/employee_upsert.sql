SELECT person_id, full_name, title, email, company_ein, start_date, is_deleted, updated_at,
       if(person_id IN (SELECT person_id FROM people), 'updated', 'inserted') AS merge_action
FROM latest_changes
UNION ALL
SELECT person_id, full_name, title, email, company_ein, start_date, false, NULL, 'kept'
FROM people ANTI JOIN latest_changes USING (person_id)
