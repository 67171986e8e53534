SELECT company_ein, service_day - 89 AS window_start, service_day AS window_end,
       previous_cost::DOUBLE AS prev_90d_cost, current_cost::DOUBLE AS current_90d_cost, pct_change
FROM rolling_costs
WHERE is_spike
