SELECT file_pos, filled_title AS title,
       CASE WHEN earlier_pos IS NOT NULL THEN 'forward' WHEN donor_pos IS NOT NULL THEN 'backward'
            ELSE 'none' END AS fill_kind,
       donor_pos
FROM filled_employees e
WHERE e.title IS NULL
