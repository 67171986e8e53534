WITH days AS (
    SELECT feed, service_day AS service_date, count(*) AS row_count FROM feed_claims GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER whole_feed AS row_share,
       row_count / median(row_count) OVER whole_feed AS times_median,
       row_count * 20 >= sum(row_count) OVER whole_feed AS is_hot
FROM days
WINDOW whole_feed AS (PARTITION BY feed)
