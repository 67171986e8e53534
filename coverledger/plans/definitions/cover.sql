-- The plans that cover at least one day.
SELECT company_ein, plan_type, carrier_name, start_day, end_day
FROM plans
WHERE company_ein IS NOT NULL AND plan_type IS NOT NULL AND start_day <= end_day
