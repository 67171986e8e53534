WITH standard AS (
    SELECT feed, claim_id,
           {company_ein: standard_ein, service_date: service_day, amount: amount,
            claim_type: claim_type} AS claim
    FROM latest_claims
)
SELECT claim_id, unnest(coalesce(n.claim, o.claim)),
       CASE WHEN n.feed IS NULL THEN 'kept' WHEN o.feed IS NULL THEN 'inserted'
            WHEN o.claim IS NOT DISTINCT FROM n.claim THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM (FROM standard WHERE feed = 'claims_raw') o
FULL JOIN (FROM standard WHERE feed = 'claims_new_feed') n USING (claim_id)
