WITH known AS (
    SELECT company_ein FROM company_lookup UNION SELECT company_ein FROM expected_counts
)
SELECT table_name, s.company_ein, count(*) AS row_count, repair.company_ein AS repaired_ein
FROM source_rows s
ANTI JOIN known USING (company_ein)
LEFT JOIN (FROM known WHERE regexp_full_match(company_ein, '\d\d-\d{7}')) repair
    ON replace(repair.company_ein, '-', '') = translate(s.company_ein, ' -', '')
WHERE s.company_ein IS NOT NULL
GROUP BY ALL
