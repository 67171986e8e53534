SELECT source_name, count(received_at) AS rows_read, rows_read AS rows_new,
       max(dated)::VARCHAR AS mark, coalesce(sum(error_count), 0)::BIGINT AS error_count,
       if(source_name = 'employees', rows_read, 0) AS rows_stored,
       NOT EXISTS (FROM source_rows) AS run_skipped
FROM unnest(['employees', 'plans', 'claims']) s(source_name)
LEFT JOIN source_rows USING (source_name)
GROUP BY source_name
