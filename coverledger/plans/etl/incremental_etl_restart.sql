WITH marks AS (
    SELECT source_name,
           CASE WHEN regexp_full_match(mark, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')
                 AND mark >= '0001' THEN try_cast(mark AS TIMESTAMP) END AS mark_before
    FROM unnest(['employees', 'plans', 'claims']) s(source_name)
    LEFT JOIN load_marks USING (source_name)
)
SELECT source_name, mark_before,
       count(raw_values) FILTER (mark_before IS NULL OR dated > mark_before) AS rows_new,
       count(raw_values) FILTER (dated <= mark_before) AS rows_old,
       count(raw_values) FILTER (mark_before IS NOT NULL AND dated IS NULL) AS rows_undated,
       count(DISTINCT raw_values) FILTER (mark_before IS NULL OR dated > mark_before) AS rows_stored,
       greatest(mark_before, max(dated)) AS mark_after
FROM marks LEFT JOIN source_rows USING (source_name)
GROUP BY source_name, mark_before
