SELECT table_name, company_ein, max(received_at) AS last_received_at,
       DATE '2026-01-01' - last_received_at::DATE AS age_days,
       age_days > CASE table_name WHEN 'claims_raw' THEN 30 WHEN 'employees_raw' THEN 90
                                  ELSE 365 END AS is_stale
FROM source_rows
WHERE received_at <= TIMESTAMP '2026-01-01'
GROUP BY table_name, company_ein
