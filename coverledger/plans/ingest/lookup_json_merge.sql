WITH objects AS (
    SELECT file_id, CASE WHEN json_valid(body) THEN body END AS document
    FROM lookup_files
    WHERE json_type(document) = 'OBJECT'
), members AS (
    SELECT file_id, m.id AS member_no, m.key AS domain, m.value ->> '$' AS company_ein
    FROM objects, json_each(document) m
    QUALIFY bool_and(m.type IN ('VARCHAR', 'NULL')) OVER (PARTITION BY file_id)
), entries AS (
    FROM members UNION ALL BY NAME FROM company_lookup
)
SELECT domain, company_ein, file_id
FROM entries
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY file_id DESC NULLS LAST, member_no DESC) = 1
