WITH counts AS (
    SELECT 'plans_raw' AS table_name, count(*) AS row_count,
           ['company_ein', 'plan_type', 'carrier_name', 'start_date', 'end_date', 'received_at']
               AS column_names,
           [count(company_ein), count(plan_type), count(carrier_name), count(start_date),
            count(end_date), count(received_at)] AS filled
    FROM plans_raw
    UNION ALL
    SELECT 'claims_raw', count(*),
           ['claim_id', 'company_ein', 'service_date', 'amount', 'claim_type', 'received_at'],
           [count(claim_id), count(company_ein), count(service_date), count(amount),
            count(claim_type), count(received_at)]
    FROM claims_raw
    UNION ALL
    SELECT 'employees_raw', count(*),
           ['file_pos', 'person_id', 'full_name', 'title', 'email', 'company_ein', 'start_date',
            'notes', 'received_at'],
           [count(file_pos), count(person_id), count(full_name), count(title), count(email),
            count(company_ein), count(start_date), count(notes), count(received_at)]
    FROM employees_raw
), per_column AS (
    SELECT table_name, unnest(column_names) AS column_name,
           generate_subscripts(column_names, 1) AS column_no, row_count,
           unnest(filled) AS non_null_count
    FROM counts
)
SELECT table_name, column_name, column_no,
       CASE WHEN column_name IN ('claim_id', 'file_pos', 'person_id') THEN 'bigint'
            WHEN column_name = 'amount' THEN 'decimal(18,2)'
            WHEN column_name = 'received_at' THEN 'timestamp_ntz'
            ELSE 'string' END AS data_type,
       row_count, non_null_count
FROM per_column
