SELECT company_ein, received_at AS silent_since,
       lead(received_at) OVER (PARTITION BY company_ein ORDER BY received_at) AS resumed_at
FROM claims_raw
QUALIFY company_ein IS NOT NULL
    AND coalesce(resumed_at, max(received_at) OVER ()) > silent_since + INTERVAL 720 HOURS
