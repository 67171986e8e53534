WITH edges AS (
    SELECT company_ein, plan_type, p.start_day, p.end_day,
           NOT bool_or(p.start_day - 1 BETWEEN o.start_day AND o.end_day) AS opens,
           NOT bool_or(p.end_day + 1 BETWEEN o.start_day AND o.end_day) AS closes
    FROM cover p JOIN cover o USING (company_ein, plan_type)
    GROUP BY ALL
), spans AS (
    SELECT company_ein, plan_type, s.start_day AS span_start, min(e.end_day) AS span_end
    FROM edges s JOIN edges e USING (company_ein, plan_type)
    WHERE s.opens AND e.closes AND e.end_day >= s.start_day
    GROUP BY ALL
)
SELECT company_ein, plan_type, span_start, span_end, span_end - span_start + 1 AS covered_days,
       count(DISTINCT carrier_name) AS carrier_count
FROM spans JOIN cover USING (company_ein, plan_type)
WHERE start_day BETWEEN span_start AND span_end
GROUP BY ALL
