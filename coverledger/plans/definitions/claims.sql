-- The rows of the old claim feed.
SELECT * FROM feed_claims WHERE feed = 'claims_raw'
