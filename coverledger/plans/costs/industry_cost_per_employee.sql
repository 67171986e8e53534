WITH costs AS (
    SELECT industry, date_trunc('month', service_day)::DATE AS service_month,
           count(*) AS claim_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_cost
    FROM claims LEFT JOIN company_attributes USING (company_ein)
    WHERE company_ein IS NOT NULL AND service_day IS NOT NULL
    GROUP BY ALL
), staff AS (
    SELECT industry, company_ein, person_id, start_day
    FROM employees LEFT JOIN company_attributes USING (company_ein)
    WHERE company_ein IS NOT NULL AND person_id IS NOT NULL
)
SELECT c.*, employee_count, total_cost::DOUBLE / nullif(employee_count, 0) AS cost_per_employee
FROM costs c,
LATERAL (SELECT count(DISTINCT (company_ein, person_id)) AS employee_count
         FROM staff s
         WHERE s.industry IS NOT DISTINCT FROM c.industry
           AND s.start_day <= last_day(c.service_month))
