SELECT company_ein, plan_type, seg_start, seg_end, carrier_name, count(*) AS plan_count
FROM segments JOIN cover USING (company_ein, plan_type)
WHERE start_day <= seg_start AND end_day >= seg_end
GROUP BY ALL
