SELECT 'sql_gaps' AS output_name, count(*) AS row_count,
       coalesce(sum(gap_length_days), 0)::BIGINT AS total
FROM gaps
UNION ALL
SELECT 'sql_spikes', count(*), count(DISTINCT company_ein) FROM rolling_costs WHERE is_spike
UNION ALL
SELECT 'sql_roster', count(DISTINCT company_ein), count(file_pos)
FROM expected_counts LEFT JOIN employees_raw USING (company_ein)
UNION ALL
SELECT 'validation_errors', coalesce(sum(error_count), 0)::BIGINT, count(*) FILTER (NOT valid_email)
FROM employees
UNION ALL
SELECT 'clean_data', count(*), count(filled_ein) FROM employees
