WITH fates AS (
    SELECT company_ein, amount,
           CASE WHEN claim_id IS NULL THEN 'no_id'
                WHEN row_number() OVER (
                    PARTITION BY claim_id
                    ORDER BY received_at DESC, amount DESC NULLS LAST, service_date DESC NULLS LAST,
                             company_ein DESC NULLS LAST, claim_type DESC NULLS LAST) > 1
                    THEN 'superseded'
                WHEN service_day IS NULL THEN 'bad_date'
                ELSE 'out' END AS fate
    FROM claims
)
SELECT company_ein, count(*) AS rows_in, count(*) FILTER (fate = 'no_id') AS rows_no_id,
       count(*) FILTER (fate = 'superseded') AS rows_superseded,
       count(*) FILTER (fate = 'bad_date') AS rows_bad_date,
       count(*) FILTER (fate = 'out') AS rows_out,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_in,
       coalesce(sum(amount) FILTER (fate = 'out'), 0)::DECIMAL(28, 2) AS amount_out
FROM fates
GROUP BY company_ein
