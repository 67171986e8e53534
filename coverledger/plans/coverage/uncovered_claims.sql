WITH extent AS (
    SELECT company_ein, plan_type AS claim_type, min(start_day) AS opened, max(end_day) AS closed
    FROM cover
    GROUP BY ALL
)
SELECT claim_id, company_ein, claim_type, service_day AS service_date, amount,
       CASE WHEN opened IS NULL THEN 'no_plan'
            WHEN service_day < opened THEN 'before_first'
            WHEN service_day > closed THEN 'after_last'
            ELSE 'in_gap' END AS reason
FROM claims c LEFT JOIN extent USING (company_ein, claim_type)
WHERE company_ein IS NOT NULL AND claim_type IS NOT NULL AND service_day IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cover p
                  WHERE p.company_ein = c.company_ein AND p.plan_type = c.claim_type
                    AND c.service_day BETWEEN p.start_day AND p.end_day)
