WITH written AS (
    SELECT 'employees_raw' AS table_name, 'start_date' AS column_name, start_date AS text
    FROM employees WHERE start_day IS NULL
    UNION ALL
    SELECT 'plans_raw', 'start_date', start_date FROM plans WHERE start_day IS NULL
    UNION ALL
    SELECT 'plans_raw', 'end_date', end_date FROM plans WHERE end_day IS NULL
    UNION ALL
    SELECT 'claims_raw', 'service_date', service_date FROM claims WHERE service_day IS NULL
)
SELECT table_name, column_name, regexp_replace(text, '\d', '9', 'g') AS layout,
       count(*) AS row_count, min(text) AS example
FROM written
GROUP BY ALL
