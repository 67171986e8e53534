-- Each person's last row in the employee file.
SELECT *
FROM employees
WHERE person_id IS NOT NULL
QUALIFY file_pos = max(file_pos) OVER (PARTITION BY person_id)
