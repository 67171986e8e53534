SELECT company_ein, plan_type, carrier_name, start_day AS start_date, end_day AS end_date
FROM plans p
WHERE concat(company_ein, plan_type, carrier_name, p.start_date, p.end_date) <> ''
