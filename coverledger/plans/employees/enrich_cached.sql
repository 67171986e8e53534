WITH companies AS (
    SELECT company_ein, if(min(received_at) < '2024-01-01', 6, 3) AS allowed_calls
    FROM employees_raw
    WHERE company_ein IS NOT NULL
    GROUP BY ALL
)
SELECT c.company_ein,
       CASE WHEN attempt IS NULL THEN 'failed' WHEN attempt <= allowed_calls - 3 THEN 'cached'
            ELSE 'fetched' END AS outcome,
       coalesce(attempt, allowed_calls)::BIGINT AS calls, industry, revenue, headcount
FROM companies c
LEFT JOIN successful_replies r ON r.company_ein = c.company_ein AND attempt <= allowed_calls
QUALIFY row_number() OVER (PARTITION BY c.company_ein ORDER BY attempt) = 1
