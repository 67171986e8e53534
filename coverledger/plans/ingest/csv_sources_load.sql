WITH layouts(folder, needed) AS (
    VALUES ('claims/', ['claim_id', 'company_ein', 'service_date', 'amount', 'claim_type']),
           ('plans/', ['company_ein', 'plan_type', 'carrier_name', 'start_date', 'end_date']),
           ('employees/',
            ['person_id', 'full_name', 'title', 'email', 'company_ein', 'start_date', 'notes'])
), files AS (
    SELECT file_name, line_no AS header_line, needed,
           CASE WHEN fields IS NULL OR NOT list_has_all(fields, needed) THEN 'header'
                WHEN file_name NOT IN (SELECT file_name FROM file_records) THEN 'no_rows'
           END AS refusal
    FROM split_lines JOIN layouts ON starts_with(file_name, folder)
    WHERE is_header
), lines AS (
    SELECT file_name, line_no,
           map(needed, [nullif(fields[list_position(header, n)], '') FOR n IN needed]) AS texts,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN NOT regexp_full_match(texts['claim_id'], '\d{1,18}')
                  OR NOT regexp_full_match(texts['person_id'], '\d{1,18}')
                  OR NOT regexp_full_match(texts['amount'], '-?\d{1,16}(\.\d{1,2})?')
                    THEN 'bad_value'
           END AS reject_reason
    FROM file_records JOIN files USING (file_name)
    WHERE refusal IS NULL
    UNION ALL
    SELECT file_name, header_line, NULL, refusal FROM files WHERE refusal IS NOT NULL
)
SELECT file_name, line_no, reject_reason, v['company_ein'] AS company_ein,
       v['claim_id']::BIGINT AS claim_id, v['service_date'] AS service_date,
       v['amount']::DECIMAL(18, 2) AS amount, v['claim_type'] AS claim_type,
       v['plan_type'] AS plan_type, v['carrier_name'] AS carrier_name,
       v['start_date'] AS start_date, v['end_date'] AS end_date,
       v['person_id']::BIGINT AS person_id, v['full_name'] AS full_name, v['title'] AS title,
       v['email'] AS email, v['notes'] AS notes
FROM (SELECT *, if(reject_reason IS NULL, texts, NULL) AS v FROM lines)
