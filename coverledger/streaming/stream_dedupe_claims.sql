SELECT DISTINCT claim_id, company_ein, service_date, amount, claim_type FROM claims_new_feed
