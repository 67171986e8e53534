-- Each person's most recent change.
SELECT * REPLACE (coalesce(is_deleted, false) AS is_deleted)
FROM employee_changes
WHERE person_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY person_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
