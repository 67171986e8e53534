SELECT file_pos, plan_type, company_ein, e.start_day AS start_date,
       min(greatest(p.start_day, e.start_day)) FILTER (p.end_day >= e.start_day) AS first_covered,
       first_covered - e.start_day AS wait_days
FROM employees e JOIN cover p USING (company_ein)
WHERE e.start_day IS NOT NULL
GROUP BY file_pos, plan_type, company_ein, e.start_day
