WITH daily AS (
    SELECT company_ein, claim_type, service_day, sum(amount) AS cost FROM claims GROUP BY ALL
), totals AS (
    SELECT company_ein, claim_type, d.service_day AS window_end, min(o.service_day) AS first_day,
           sum(o.cost) FILTER (d.service_day - o.service_day BETWEEN 90 AND 179) AS previous_cost,
           sum(o.cost) FILTER (d.service_day - o.service_day BETWEEN 0 AND 89) AS current_cost
    FROM daily d JOIN daily o USING (company_ein, claim_type)
    GROUP BY ALL
)
SELECT company_ein, claim_type, window_end, previous_cost::DOUBLE AS prev_90d_cost,
       current_cost::DOUBLE AS current_90d_cost,
       (current_cost - previous_cost)::DOUBLE / previous_cost::DOUBLE AS pct_change
FROM totals
WHERE window_end - first_day >= 179 AND previous_cost > 0 AND current_cost > 3 * previous_cost
