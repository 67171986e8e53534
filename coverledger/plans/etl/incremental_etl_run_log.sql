WITH runs AS (
    SELECT * FROM unnest([1, 2, 3]::BIGINT[]) r(run_no),
                  unnest(['employees', 'plans', 'claims']) s(source_name)
), inputs AS (
    FROM runs JOIN source_rows USING (source_name) WHERE run_no > 1 OR received_at < '2025-01-01'
), marks AS (
    SELECT run_no, source_name, max(dated) AS mark_after,
           lag(max(dated)) OVER (PARTITION BY source_name ORDER BY run_no) AS mark_before
    FROM runs LEFT JOIN inputs USING (run_no, source_name)
    GROUP BY run_no, source_name
), taken AS (
    FROM inputs JOIN marks USING (run_no, source_name)
    WHERE mark_before IS NULL OR dated > mark_before
)
SELECT run_no, source_name, rows_read, rows_new, mark_after::VARCHAR AS mark, error_count,
       rows_stored, sum(rows_new) OVER (PARTITION BY run_no) = 0 AS run_skipped
FROM marks m,
LATERAL (SELECT count(*) AS rows_read FROM inputs i
         WHERE i.run_no = m.run_no AND i.source_name = m.source_name),
LATERAL (SELECT count(*) AS rows_new, coalesce(sum(error_count), 0)::BIGINT AS error_count
         FROM taken t WHERE t.run_no = m.run_no AND t.source_name = m.source_name),
LATERAL (SELECT count(DISTINCT raw_values) AS rows_stored FROM taken t
         WHERE t.run_no <= m.run_no AND t.source_name = m.source_name
           AND t.source_name = 'employees')
