WITH states AS (
    FROM (
        SELECT person_id, full_name, title, email, company_ein, start_date,
               is_deleted IS TRUE AS is_deleted, updated_at, change_id
        FROM employee_changes WHERE person_id IS NOT NULL
        UNION ALL
        SELECT person_id, full_name, title, email, company_ein, start_date, false, NULL, NULL
        FROM people
    )
    QUALIFY row_number() OVER (
        PARTITION BY person_id, updated_at ORDER BY change_id DESC NULLS LAST) = 1
), starts AS (
    FROM states
    QUALIFY (full_name, title, email, company_ein, start_date, is_deleted) IS DISTINCT FROM
        lag((full_name, title, email, company_ein, start_date, is_deleted))
            OVER (PARTITION BY person_id ORDER BY updated_at NULLS FIRST)
)
SELECT person_id, row_number() OVER in_time AS version_no, full_name, title, email, company_ein,
       start_date, is_deleted, updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY person_id ORDER BY updated_at NULLS FIRST)
