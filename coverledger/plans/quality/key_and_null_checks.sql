WITH per_table AS (
    SELECT 'employees_raw' AS table_name, count(*) AS row_count, unnest([
        ('not_null', 'person_id', count(*) - count(person_id)),
        ('not_null', 'email', count(*) - count(email)),
        ('not_null', 'company_ein', count(*) - count(company_ein)),
        ('not_null', 'start_date', count(*) - count(start_date)),
        ('unique', 'person_id', count(person_id) - count(DISTINCT person_id)),
        ('no_duplicates', '*', count(*) - count(
            DISTINCT (person_id, full_name, title, email, company_ein, start_date, notes)))
    ]) AS test
    FROM employees_raw
    UNION ALL
    SELECT 'plans_raw', count(*), unnest([
        ('not_null', 'company_ein', count(*) - count(company_ein)),
        ('not_null', 'plan_type', count(*) - count(plan_type)),
        ('not_null', 'start_date', count(*) - count(start_date)),
        ('not_null', 'end_date', count(*) - count(end_date)),
        ('no_duplicates', '*', count(*) - count(
            DISTINCT (company_ein, plan_type, carrier_name, start_date, end_date)))
    ])
    FROM plans_raw
    UNION ALL
    SELECT 'claims_raw', count(*), unnest([
        ('not_null', 'claim_id', count(*) - count(claim_id)),
        ('not_null', 'company_ein', count(*) - count(company_ein)),
        ('not_null', 'service_date', count(*) - count(service_date)),
        ('not_null', 'amount', count(*) - count(amount)),
        ('unique', 'claim_id', count(claim_id) - count(DISTINCT claim_id)),
        ('no_duplicates', '*', count(*) - count(
            DISTINCT (claim_id, company_ein, service_date, amount, claim_type)))
    ])
    FROM claims_raw
)
SELECT table_name, test[1] AS test_name, test[2] AS column_name, row_count, test[3] AS failures,
       failures = 0 AS passed
FROM per_table
