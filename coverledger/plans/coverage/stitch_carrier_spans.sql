SELECT company_ein, plan_type, s.carrier_name, span_start, span_end, count(*) AS plan_count
FROM carrier_spans s JOIN cover p USING (company_ein, plan_type)
WHERE s.carrier_name IS NOT DISTINCT FROM p.carrier_name
  AND p.start_day BETWEEN span_start AND span_end
GROUP BY ALL
