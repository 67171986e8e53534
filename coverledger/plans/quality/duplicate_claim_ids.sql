SELECT claim_id, count(*) AS row_count,
       count(DISTINCT (company_ein, service_date, amount, claim_type)) AS version_count,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM claims_raw
WHERE claim_id IS NOT NULL
GROUP BY claim_id
HAVING row_count > 1
