-- The buckets that have facts.
-- uses: indexer_attempts, query_results
SELECT 'indexer' AS topic, feed, day, bucket_start FROM indexer_attempts
UNION
SELECT 'query', feed, day, bucket_start FROM query_results
