WITH companies AS (
    SELECT DISTINCT company_ein FROM source_rows WHERE company_ein IS NOT NULL
)
SELECT company_ein, employee_count, plan_rows, carrier_count, claim_rows, claim_cost,
       last_service_date, industry, revenue, headcount
FROM companies k LEFT JOIN company_attributes USING (company_ein),
LATERAL (SELECT count(DISTINCT person_id) AS employee_count
         FROM employees_raw e WHERE e.company_ein = k.company_ein),
LATERAL (SELECT count(*) AS plan_rows, count(DISTINCT carrier_name) AS carrier_count
         FROM plans_raw p WHERE p.company_ein = k.company_ein),
LATERAL (SELECT count(*) AS claim_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS claim_cost,
                max(service_day) AS last_service_date
         FROM claims c WHERE c.company_ein = k.company_ein)
