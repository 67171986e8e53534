WITH found AS (
    SELECT *, ['claim_id', 'company_ein', 'service_date', 'amount', 'claim_type'] AS agreed,
           [nullif(fields[list_position(header, n)], '') FOR n IN agreed] AS texts
    FROM file_records
    WHERE starts_with(file_name, 'claims/')
), checked AS (
    SELECT *,
           CASE WHEN header IS NULL OR NOT list_has_all(header, agreed) THEN 'header'
                WHEN NOT well_formed THEN 'malformed'
                WHEN NOT regexp_full_match(texts[1], '\d{1,18}') THEN 'claim_id'
                WHEN NOT regexp_full_match(
                    texts[3], '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')
                  OR texts[3] < '0001'
                  OR (texts[3] IS NOT NULL AND try_cast(texts[3] AS DATE) IS NULL)
                    THEN 'service_date'
                WHEN NOT regexp_full_match(texts[4], '-?\d{1,16}(\.\d{1,2})?') THEN 'amount'
           END AS reject_reason,
           CASE WHEN reject_reason IS NULL THEN texts END AS accepted
    FROM found
)
SELECT file_name, line_no, accepted[1]::BIGINT AS claim_id, accepted[2] AS company_ein,
       accepted[3]::DATE AS service_date, accepted[4]::DECIMAL(18, 2) AS amount,
       accepted[5] AS claim_type, reject_reason
FROM checked
