-- The plan rows, with their dates parsed and the EIN in standard form.
SELECT *,
       CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')
             AND start_date >= '0001' THEN try_cast(start_date AS TIMESTAMP) END AS start_ts,
       CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')
             AND end_date >= '0001' THEN try_cast(end_date AS TIMESTAMP) END AS end_ts,
       start_ts::DATE AS start_day,
       end_ts::DATE AS end_day,
       translate(company_ein, ' -', '') AS ein_digits,
       CASE WHEN regexp_full_match(ein_digits, '\d{9}')
            THEN ein_digits[:2] || '-' || ein_digits[3:] END AS standard_ein
FROM plans_raw
