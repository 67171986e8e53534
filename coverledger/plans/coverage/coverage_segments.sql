SELECT company_ein, plan_type, seg_start, seg_end,
       count(*) FILTER (start_day <= seg_start AND end_day >= seg_end) AS active_plans
FROM segments JOIN cover USING (company_ein, plan_type)
GROUP BY ALL
