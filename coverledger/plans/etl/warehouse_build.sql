WITH model_rows AS (
    SELECT 'stg_employees' AS model_name, company_ein, NULL::DECIMAL(18, 2) AS amount
    FROM (SELECT DISTINCT * EXCLUDE (file_pos, received_at) FROM employees_raw)
    UNION ALL
    SELECT 'stg_plans', company_ein, NULL
    FROM (SELECT DISTINCT * EXCLUDE received_at FROM plans_raw)
    UNION ALL
    SELECT 'stg_claims', company_ein, amount
    FROM (SELECT DISTINCT * EXCLUDE received_at FROM claims_raw)
    UNION ALL
    SELECT 'fct_employees', filled_ein, NULL FROM people
    UNION ALL
    SELECT 'fct_plans', standard_ein, NULL
    FROM (SELECT DISTINCT standard_ein, plan_type, carrier_name, start_day, end_day FROM plans)
    WHERE standard_ein IS NOT NULL AND plan_type IS NOT NULL AND start_day <= end_day
    UNION ALL
    SELECT 'fct_claims', company_ein, amount FROM latest_claims WHERE feed = 'claims_raw'
), standard AS (
    SELECT model_name, amount,
           nullif(regexp_extract(translate(company_ein, ' -', ''), '^\d{9}$'), '') AS company
    FROM model_rows
), with_summary AS (
    FROM standard
    UNION ALL
    SELECT 'company_summary', sum(amount), company
    FROM standard WHERE model_name LIKE 'fct%' AND company IS NOT NULL GROUP BY company
)
SELECT name AS model_name, count(s.model_name) AS row_count,
       count(DISTINCT company) AS company_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_cost
FROM unnest(['stg_employees', 'stg_plans', 'stg_claims', 'fct_employees', 'fct_plans', 'fct_claims',
             'company_summary']) models(name)
LEFT JOIN with_summary s ON s.model_name = name
GROUP BY name
