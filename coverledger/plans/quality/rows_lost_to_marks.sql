WITH marked AS (
    SELECT source_name, received_at::DATE AS run_day, dated,
           max(dated) OVER (PARTITION BY source_name ORDER BY run_day
                            GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
    FROM source_rows
)
SELECT source_name, run_day, mark_before,
       count(*) FILTER (mark_before IS NULL OR dated > mark_before) AS rows_taken,
       count(*) FILTER (dated <= mark_before) AS rows_late,
       count(*) FILTER (mark_before IS NOT NULL AND dated IS NULL) AS rows_undated
FROM marked
GROUP BY ALL
