WITH old_claims AS (FROM latest_claims WHERE feed = 'claims_raw'),
     new_claims AS (FROM latest_claims WHERE feed = 'claims_new_feed')
SELECT claim_id, difference, old_value, new_value
FROM old_claims o JOIN new_claims n USING (claim_id),
LATERAL (VALUES
    ('company_ein', o.company_ein, n.company_ein),
    ('service_date', o.service_date, n.service_date),
    ('amount', o.amount::VARCHAR, n.amount::VARCHAR),
    ('claim_type', o.claim_type, n.claim_type)
) compared(difference, old_value, new_value)
WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT claim_id, 'added', NULL, NULL FROM new_claims ANTI JOIN old_claims USING (claim_id)
UNION ALL
SELECT claim_id, 'dropped', NULL, NULL FROM old_claims ANTI JOIN new_claims USING (claim_id)
WHERE received_at >= '2025-09-01'
