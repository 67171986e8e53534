SELECT domain, domain_ein AS lookup_ein, count(*) AS row_count,
       count(*) FILTER (company_ein IS NULL AND domain_ein IS NOT NULL) AS inferred,
       count(*) FILTER (filled_ein IS NULL) AS unresolved,
       count(*) FILTER (company_ein = domain_ein) AS agreeing,
       count(*) FILTER (company_ein <> domain_ein) AS conflicting
FROM employees
GROUP BY ALL
