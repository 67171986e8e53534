-- The attributes in every successful reply of the company-data service.
SELECT company_ein, attempt,
       CASE WHEN json_valid(body) THEN body END AS document,
       document ->> '$.sample_response.industry' AS industry,
       document ->> '$.sample_response.revenue' AS revenue,
       document ->> '$.sample_response.headcount' AS headcount
FROM enrichment_replies
WHERE status_code = 200 AND attempt >= 1
