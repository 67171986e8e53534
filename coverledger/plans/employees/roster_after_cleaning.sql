WITH counts AS (
    SELECT coalesce(x.company_ein, filled_ein) AS ein, x.company_ein IS NULL AS unlisted, expected,
           count(person_id) AS observed, abs(observed - expected::HUGEINT) * 100 AS scaled,
           scaled / nullif(expected, 0) AS p
    FROM expected_counts x FULL JOIN people ON filled_ein = x.company_ein
    GROUP BY ein, unlisted, expected
)
SELECT ein AS company_ein, expected, observed,
       (200 * scaled + abs(expected)) // (2 * nullif(expected, 0)::HUGEINT) / 100 AS pct_diff,
       CASE WHEN unlisted THEN 'Unlisted' WHEN p < 20 THEN 'Low' WHEN p < 50 THEN 'Medium'
            WHEN p <= 100 THEN 'High' ELSE 'Critical' END AS severity
FROM counts
WHERE ein IS NOT NULL
