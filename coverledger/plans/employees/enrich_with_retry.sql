SELECT company_ein, coalesce(attempt, 3)::BIGINT AS attempts, attempt IS NOT NULL AS succeeded,
       [0, 0.5, 1.5][attempts]::DOUBLE AS backoff_seconds, industry, revenue, headcount
FROM (SELECT DISTINCT company_ein FROM employees_raw WHERE company_ein IS NOT NULL)
LEFT JOIN company_attributes USING (company_ein)
