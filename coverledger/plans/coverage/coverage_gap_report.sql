SELECT g.*,
       (SELECT max(carrier_name) FROM cover p
        WHERE p.company_ein = g.company_ein AND p.plan_type = g.plan_type
          AND p.end_day = g.gap_start - 1) AS previous_carrier,
       (SELECT first(carrier_name ORDER BY carrier_name NULLS FIRST) FROM cover p
        WHERE p.company_ein = g.company_ein AND p.plan_type = g.plan_type
          AND p.start_day = g.gap_end + 1) AS next_carrier
FROM gaps g
