-- From the day after a plan ends until the next covered day, where that is more than 7 days.
SELECT company_ein, plan_type, p.end_day + 1 AS gap_start, min(later.start_day) - 1 AS gap_end,
       gap_end - gap_start + 1 AS gap_length_days
FROM cover p JOIN cover later USING (company_ein, plan_type)
WHERE later.end_day > p.end_day
GROUP BY company_ein, plan_type, gap_start
HAVING gap_length_days > 7
