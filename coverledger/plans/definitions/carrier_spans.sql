-- A span starts where the carrier does not cover the day before, and ends likewise.
WITH edges AS (
    SELECT p.company_ein, p.plan_type, p.carrier_name, p.start_day, p.end_day,
           NOT bool_or(p.start_day - 1 BETWEEN o.start_day AND o.end_day) AS opens,
           NOT bool_or(p.end_day + 1 BETWEEN o.start_day AND o.end_day) AS closes
    FROM cover p JOIN cover o USING (company_ein, plan_type)
    WHERE p.carrier_name IS NOT DISTINCT FROM o.carrier_name
    GROUP BY ALL
)
SELECT company_ein, plan_type, s.carrier_name, s.start_day AS span_start, min(e.end_day) AS span_end
FROM edges s JOIN edges e USING (company_ein, plan_type)
WHERE s.opens AND e.closes AND e.end_day >= s.start_day
  AND s.carrier_name IS NOT DISTINCT FROM e.carrier_name
GROUP BY ALL
