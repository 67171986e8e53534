WITH counted AS (
    SELECT *, date_trunc('month', received_at)::DATE AS received_month,
           count(service_day) OVER (PARTITION BY feed, received_month, service_day) AS day_rows
    FROM feed_claims
)
SELECT feed, received_month, count(*) AS row_count, count(*) - count(claim_id) AS missing_ids,
       count(claim_id) - count(DISTINCT claim_id) AS repeated_ids,
       count(*) FILTER (NOT regexp_full_match(coalesce(company_ein, ''), '\d\d-\d{7}')) AS bad_eins,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_cost,
       first(service_day ORDER BY day_rows DESC, service_day) AS top_service_date,
       max(day_rows) AS top_date_rows
FROM counted
GROUP BY ALL
