-- Each company's first successful reply within three calls.
SELECT *
FROM successful_replies
WHERE attempt <= 3
QUALIFY attempt = min(attempt) OVER (PARTITION BY company_ein)
