WITH contracts AS (
    SELECT standard_ein AS company_ein, plan_type, carrier_name, start_day AS start_date,
           end_day AS end_date, end_day - start_day + 1 AS plan_days,
           DATE '2026-01-01' BETWEEN start_day AND end_day AS is_active,
           min(received_at) AS first_received_at
    FROM plans
    WHERE standard_ein IS NOT NULL AND plan_type IS NOT NULL AND start_day <= end_day
    GROUP BY ALL
)
SELECT md5(array_to_string([coalesce(length(part) || ':' || part, '') FOR part IN
           [company_ein, plan_type, carrier_name, start_date::VARCHAR, end_date::VARCHAR]
       ], '|')) AS plan_key, *
FROM contracts
