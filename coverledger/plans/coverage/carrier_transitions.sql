SELECT company_ein, plan_type, row_number() OVER in_order AS span_no, carrier_name, span_end,
       lead(carrier_name) OVER in_order AS next_carrier,
       lead(span_start) OVER in_order AS next_start,
       next_start - span_end - 1 AS days_between,
       next_carrier IS DISTINCT FROM carrier_name AS is_switch
FROM carrier_spans
WINDOW in_order AS (
    PARTITION BY company_ein, plan_type ORDER BY span_start, span_end, carrier_name NULLS FIRST)
QUALIFY next_start IS NOT NULL
