SELECT company_ein, claim_rows, plan_rows, employee_rows, claim_plan_pairs,
       claim_plan_pairs / claim_rows AS fanout,
       claim_plan_pairs::DOUBLE * employee_rows AS three_way_rows
FROM (SELECT company_ein, count(*) AS claim_rows FROM claims_raw GROUP BY ALL) k,
LATERAL (SELECT count(*) AS plan_rows FROM plans_raw WHERE company_ein = k.company_ein),
LATERAL (SELECT count(*) AS employee_rows FROM employees_raw WHERE company_ein = k.company_ein),
LATERAL (SELECT count(*) AS claim_plan_pairs
         FROM claims_raw c JOIN plans_raw p ON p.company_ein = c.company_ein
         WHERE c.company_ein = k.company_ein AND c.claim_type = p.plan_type)
WHERE company_ein IS NOT NULL
