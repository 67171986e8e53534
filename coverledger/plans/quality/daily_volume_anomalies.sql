WITH counts AS (
    SELECT table_name, received_at::DATE AS received_day, count(*) AS n FROM source_rows GROUP BY ALL
), calendar AS (
    SELECT table_name,
           unnest(generate_series(min(received_day), max(received_day), INTERVAL 1 DAY))::DATE
               AS received_day
    FROM counts
    GROUP BY table_name
), compared AS (
    SELECT table_name, received_day, coalesce(n, 0) AS row_count,
           CASE WHEN count(*) OVER earlier = 28 THEN sum(coalesce(n, 0)) OVER earlier END AS usual
    FROM calendar LEFT JOIN counts USING (table_name, received_day)
    WINDOW earlier AS (
        PARTITION BY table_name ORDER BY received_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT table_name, received_day, row_count, usual / 28 AS baseline,
       CASE WHEN coalesce(usual, 0) = 0 THEN 'no_baseline'
            WHEN row_count * 28 >= usual * 10 THEN 'jump'
            WHEN row_count * 280 <= usual THEN 'drop'
            ELSE 'normal' END AS status
FROM compared
