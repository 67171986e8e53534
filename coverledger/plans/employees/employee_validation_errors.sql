SELECT row_id, 'email' AS field, 'Invalid email' AS error_reason FROM employees WHERE NOT valid_email
UNION ALL
SELECT row_id, 'start_date', 'Invalid date' FROM employees WHERE start_ts IS NULL
