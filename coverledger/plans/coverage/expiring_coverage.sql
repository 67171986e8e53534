WITH lapses AS (
    SELECT DISTINCT company_ein, plan_type, end_day
    FROM cover p
    WHERE end_day - DATE '2026-01-01' BETWEEN 0 AND 89
      AND NOT EXISTS (SELECT 1 FROM cover o
                      WHERE o.company_ein = p.company_ein AND o.plan_type = p.plan_type
                        AND o.end_day > p.end_day AND o.start_day <= p.end_day + 8)
)
SELECT company_ein, plan_type, end_day AS last_covered_day,
       end_day - DATE '2026-01-01' + 1 AS days_left,
       (SELECT min(start_day) FROM cover o
        WHERE o.company_ein = l.company_ein AND o.plan_type = l.plan_type
          AND o.start_day > l.end_day) AS resumes_on,
       (SELECT count(*) FROM people e WHERE e.company_ein = l.company_ein) AS employee_count
FROM lapses l
