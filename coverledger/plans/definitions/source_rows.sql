-- The rows of the three sources, with the date that they are loaded by and all their raw values.
SELECT 'employees' AS source_name, 'employees_raw' AS table_name, company_ein, received_at,
       start_ts AS dated, error_count, [file_pos::VARCHAR] AS raw_values
FROM employees
UNION ALL
SELECT 'plans', 'plans_raw', company_ein, received_at, start_ts, 0,
       [company_ein, plan_type, carrier_name, start_date, end_date, received_at::VARCHAR]
FROM plans
UNION ALL
SELECT 'claims', 'claims_raw', company_ein, received_at, service_ts, 0,
       [claim_id::VARCHAR, company_ein, service_date, amount::VARCHAR, claim_type,
        received_at::VARCHAR]
FROM claims
