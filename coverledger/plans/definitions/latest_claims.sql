-- The current version of each claim in each feed.
SELECT *
FROM feed_claims
WHERE claim_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed, claim_id
    ORDER BY received_at DESC, amount DESC NULLS LAST, service_date DESC NULLS LAST,
             company_ein DESC NULLS LAST, claim_type DESC NULLS LAST) = 1
