WITH runs AS (
    SELECT *, max(service_day) FILTER (NOT is_spike)
                  OVER (PARTITION BY company_ein ORDER BY service_day) AS last_calm_day
    FROM rolling_costs
)
SELECT company_ein, min(service_day) AS episode_start, max(service_day) AS episode_end,
       count(*) AS spike_days, max(pct_change) AS peak_pct_change,
       coalesce(sum(daily_cost), 0)::DECIMAL(28, 2) AS episode_cost
FROM runs
WHERE is_spike
GROUP BY company_ein, last_calm_day
