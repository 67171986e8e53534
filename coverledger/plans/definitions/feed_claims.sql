-- The rows of both claim feeds, with the date parsed and the EIN in standard form.
WITH both_feeds AS (
    SELECT 'claims_raw' AS feed, * FROM claims_raw
    UNION ALL
    SELECT 'claims_new_feed', * FROM claims_new_feed
)
SELECT *,
       CASE WHEN regexp_full_match(service_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')
             AND service_date >= '0001' THEN try_cast(service_date AS TIMESTAMP) END AS service_ts,
       service_ts::DATE AS service_day,
       translate(company_ein, ' -', '') AS ein_digits,
       CASE WHEN regexp_full_match(ein_digits, '\d{9}')
            THEN ein_digits[:2] || '-' || ein_digits[3:] END AS standard_ein
FROM both_feeds
