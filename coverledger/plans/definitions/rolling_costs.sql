-- Each company's claim days, with the totals of the 90 days ending there and of the 90 before.
WITH daily AS (
    SELECT company_ein, service_day, sum(amount) AS daily_cost FROM claims GROUP BY ALL
)
SELECT d.company_ein, d.service_day, d.daily_cost,
       sum(o.daily_cost) FILTER (o.service_day > d.service_day - 90) AS current_cost,
       sum(o.daily_cost) FILTER (o.service_day <= d.service_day - 90) AS previous_cost,
       coalesce(previous_cost > 0 AND current_cost > 3 * previous_cost, false) AS is_spike,
       (current_cost - previous_cost)::DOUBLE / previous_cost::DOUBLE AS pct_change
FROM daily d
JOIN daily o ON o.company_ein = d.company_ein
            AND o.service_day BETWEEN d.service_day - 179 AND d.service_day
GROUP BY d.company_ein, d.service_day, d.daily_cost
