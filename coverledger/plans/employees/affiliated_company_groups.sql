WITH RECURSIVE links AS (
    SELECT company_ein AS a, domain_ein AS b
    FROM employees
    WHERE company_ein <> domain_ein
    GROUP BY ALL
    HAVING count(DISTINCT person_id) >= 2
), both_ways AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reachable AS (
    SELECT a, b FROM both_ways
    UNION
    SELECT r.a, w.b FROM reachable r JOIN both_ways w ON w.a = r.b
)
SELECT a AS company_ein, min(b) AS group_ein, count(*) AS group_size FROM reachable GROUP BY a
