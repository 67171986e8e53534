WITH tidied AS (
    SELECT *, translate(company_ein, ' -', '') AS digits,
           [CASE WHEN lower(trim(t, ' ')) NOT IN
                     ('', '-', '?', 'n.a.', 'n/a', 'na', 'nan', 'none', 'null', 'unknown')
                 THEN trim(t, ' ') END FOR t IN [full_name, title, lower(email)]] AS texts
    FROM employees
)
SELECT file_pos, person_id, regexp_replace(texts[1], ' +', ' ', 'g') AS full_name,
       regexp_replace(texts[2], ' +', ' ', 'g') AS title, texts[3] AS email,
       nullif(string_split(texts[3], '@')[2], '') AS email_domain,
       CASE WHEN regexp_full_match(digits, '\d{9}')
            THEN digits[:2] || '-' || digits[3:] END AS company_ein,
       start_day AS start_date
FROM tidied
