SELECT company_ein, plan_type, gap_start, gap_end, claim_count, claim_cost, employee_count
FROM gaps g,
LATERAL (SELECT count(*) AS claim_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS claim_cost
         FROM claims c
         WHERE c.company_ein = g.company_ein AND c.claim_type = g.plan_type
           AND c.service_day BETWEEN g.gap_start AND g.gap_end),
LATERAL (SELECT count(DISTINCT person_id) AS employee_count
         FROM employees e
         WHERE e.company_ein = g.company_ein AND e.start_day <= g.gap_end)
