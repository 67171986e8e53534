SELECT company_ein, service_day AS service_date, daily_cost::DECIMAL(28, 2) AS daily_cost,
       current_cost::DECIMAL(28, 2) AS current_90d_cost,
       previous_cost::DECIMAL(28, 2) AS prev_90d_cost
FROM rolling_costs
