SELECT company_ein, service_day AS service_date, count(*) AS claim_count,
       sum(amount)::DECIMAL(28, 2) AS daily_cost, max(received_at) AS last_received_at
FROM claims
WHERE company_ein IS NOT NULL AND service_day IS NOT NULL
GROUP BY ALL
