WITH layouts(folder, agreed) AS (VALUES
    ('claims/', ['claim_id', 'company_ein', 'service_date', 'amount', 'claim_type']),
    ('plans/', ['company_ein', 'plan_type', 'carrier_name', 'start_date', 'end_date']),
    ('employees/',
     ['person_id', 'full_name', 'title', 'email', 'company_ein', 'start_date', 'notes'])
), files AS (
    SELECT file_name, agreed, coalesce(header, []) AS found,
           (SELECT count(*) FROM file_records r
            WHERE r.file_name = h.file_name AND NOT well_formed) AS malformed_lines
    FROM file_headers h JOIN layouts ON starts_with(file_name, folder)
)
SELECT file_name,
       len([n FOR n IN agreed IF NOT list_contains(found, n)]) AS missing_columns,
       len([n FOR n IN found IF NOT list_contains(agreed, n)]) AS extra_columns,
       len(found) - len(list_distinct(found)) AS repeated_columns,
       malformed_lines, found = agreed AND malformed_lines = 0 AS passed
FROM files
