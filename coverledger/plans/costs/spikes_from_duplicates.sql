WITH both_sets AS (
    SELECT 'raw' AS found_in, * FROM claims
    UNION ALL
    SELECT 'deduplicated', * FROM claims WHERE claim_id IS NULL
    UNION ALL
    SELECT 'deduplicated', * FROM latest_claims WHERE feed = 'claims_raw'
), daily AS (
    SELECT found_in, company_ein, service_day, sum(amount) AS cost FROM both_sets GROUP BY ALL
), totals AS (
    SELECT found_in, company_ein, d.service_day AS window_end,
           sum(o.cost) FILTER (d.service_day - o.service_day >= 90) AS previous_cost,
           sum(o.cost) FILTER (d.service_day - o.service_day < 90) AS current_cost
    FROM daily d JOIN daily o USING (found_in, company_ein)
    WHERE d.service_day - o.service_day BETWEEN 0 AND 179
    GROUP BY ALL
)
SELECT company_ein, window_end, found_in, previous_cost::DOUBLE AS prev_90d_cost,
       current_cost::DOUBLE AS current_90d_cost
FROM totals
WHERE previous_cost > 0 AND current_cost > 3 * previous_cost
QUALIFY count(*) OVER (PARTITION BY company_ein, window_end) = 1
