WITH counted AS (
    SELECT company_ein, plan_type, seg_start, seg_end,
           count(DISTINCT carrier_name) FILTER (seg_start BETWEEN start_day AND end_day) AS carriers
    FROM segments JOIN cover USING (company_ein, plan_type)
    GROUP BY ALL
), runs AS (
    SELECT *, count(*) FILTER (carriers < 2)
                  OVER (PARTITION BY company_ein, plan_type ORDER BY seg_start) AS run_no
    FROM counted
)
SELECT company_ein, plan_type, min(seg_start) AS overlap_start, max(seg_end) AS overlap_end,
       overlap_end - overlap_start + 1 AS overlap_days, max(carriers) AS peak_carriers
FROM runs
WHERE carriers >= 2
GROUP BY company_ein, plan_type, run_no
