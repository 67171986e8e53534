-- The employee rows, numbered, checked, and with the EIN that their email domain suggests.
SELECT e.*,
       row_number() OVER (ORDER BY file_pos) - 1 AS row_id,
       CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')
             AND start_date >= '0001' THEN try_cast(start_date AS TIMESTAMP) END AS start_ts,
       start_ts::DATE AS start_day,
       coalesce(regexp_matches(email, '^[^@]+@[^@]+\.[^@]+'), false) AS valid_email,
       (NOT valid_email)::BIGINT + (start_ts IS NULL)::BIGINT AS error_count,
       string_split(email, '@')[2] AS domain,
       l.company_ein AS domain_ein,
       coalesce(e.company_ein, l.company_ein) AS filled_ein
FROM employees_raw e
LEFT JOIN company_lookup l ON l.domain = string_split(email, '@')[2]
