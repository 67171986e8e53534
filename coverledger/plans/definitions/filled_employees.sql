-- The employee rows with the row that gives each its title: first by name, then from anyone later.
WITH by_name AS (
    SELECT *, CASE WHEN title IS NOT NULL THEN file_pos
                   WHEN full_name IS NOT NULL THEN max(file_pos) FILTER (title IS NOT NULL)
                       OVER (PARTITION BY full_name ORDER BY file_pos) END AS earlier_pos
    FROM employees
), donors AS (
    SELECT *, last_value(earlier_pos IGNORE NULLS) OVER (ORDER BY file_pos DESC) AS donor_pos
    FROM by_name
)
SELECT d.*, donor.title AS filled_title
FROM donors d LEFT JOIN employees_raw donor ON donor.file_pos = d.donor_pos
