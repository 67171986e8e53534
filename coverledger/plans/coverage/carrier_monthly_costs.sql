WITH numbered AS (
    SELECT row_number() OVER () AS claim_no, * FROM claims
), charged AS (
    SELECT carrier_name, plan_type, service_day, amount
    FROM numbered c
    JOIN cover p ON p.company_ein = c.company_ein AND p.plan_type = c.claim_type
                AND c.service_day BETWEEN p.start_day AND p.end_day
    QUALIFY row_number() OVER (
        PARTITION BY claim_no ORDER BY start_day DESC, carrier_name NULLS FIRST) = 1
)
SELECT carrier_name, plan_type, date_trunc('month', service_day)::DATE AS service_month,
       count(*) AS claim_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_cost
FROM charged
GROUP BY ALL
