-- The stretches between consecutive days on which a plan starts or stops.
WITH boundaries AS (
    SELECT DISTINCT company_ein, plan_type, unnest([start_day, end_day + 1]) AS seg_start FROM cover
)
SELECT *, lead(seg_start) OVER (PARTITION BY company_ein, plan_type ORDER BY seg_start) - 1 AS seg_end
FROM boundaries
QUALIFY seg_end IS NOT NULL
