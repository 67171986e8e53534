WITH delays AS (
    SELECT source_name, received_at::DATE - dated::DATE AS delay
    FROM source_rows
    WHERE dated IS NOT NULL
)
SELECT source_name, within_days, count(*) FILTER (delay <= within_days) AS rows_within,
       count(*) FILTER (delay > within_days) AS rows_later, rows_within / count(*) AS share_within
FROM delays, unnest([0, 7, 30, 90, 365]::BIGINT[]) limits(within_days)
GROUP BY source_name, within_days
