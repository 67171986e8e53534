WITH staff AS (
    SELECT person_id, company_ein FROM latest_changes WHERE NOT is_deleted
    UNION ALL
    SELECT person_id, company_ein FROM people ANTI JOIN latest_changes USING (person_id)
), counts AS (
    SELECT company_ein, expected, count(person_id) AS observed,
           abs(observed - expected::HUGEINT) * 100 / nullif(expected, 0) AS p
    FROM expected_counts LEFT JOIN staff USING (company_ein)
    GROUP BY company_ein, expected
)
SELECT company_ein, expected, observed,
       CASE WHEN p < 20 THEN 'Low' WHEN p <= 49 THEN 'Medium' WHEN p >= 50 AND p <= 100 THEN 'High'
            ELSE 'Critical' END AS severity
FROM counts
