WITH counts AS (
    SELECT company_ein, expected, count(file_pos) AS observed,
           abs(observed - expected::HUGEINT) * 100 AS scaled, scaled / nullif(expected, 0) AS p
    FROM expected_counts LEFT JOIN employees_raw USING (company_ein)
    GROUP BY company_ein, expected
)
SELECT company_ein AS company_name, expected, observed,
       (200 * scaled + abs(expected)) // (2 * nullif(expected, 0)::HUGEINT) / 100 AS pct_diff,
       CASE WHEN p < 20 THEN 'Low' WHEN p <= 49 THEN 'Medium' WHEN p >= 50 AND p <= 100 THEN 'High'
            ELSE 'Critical' END AS severity
FROM counts
