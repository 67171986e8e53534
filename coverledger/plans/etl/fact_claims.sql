SELECT md5(concat(length(claim_id::VARCHAR), ':', claim_id)) AS claim_key, claim_id,
       standard_ein AS company_ein, service_day AS service_date, amount, claim_type, received_at,
       DATE '2026-01-01' - service_day AS claim_age_days
FROM latest_claims
WHERE feed = 'claims_raw'
