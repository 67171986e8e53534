SELECT company_ein, plan_type, carrier_name, start_date, end_date, field, error_reason
FROM plans,
LATERAL (VALUES
    ('company_ein', 'Invalid EIN', NOT regexp_full_match(coalesce(company_ein, ''), '\d\d-\d{7}')),
    ('plan_type', 'Missing value', plan_type IS NULL),
    ('start_date', 'Invalid date', start_day IS NULL),
    ('end_date', 'Invalid date', end_day IS NULL),
    ('end_date', 'End before start', end_day < start_day)
) checks(field, error_reason, failed)
WHERE failed
