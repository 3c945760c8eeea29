-- The buckets of known indexers that can be called good or bad.
-- uses: indexer_bucket
SELECT *, num_200 < 0.9 * query_count AS is_bad
FROM indexer_bucket
WHERE indexer IS NOT NULL AND query_count >= 50 AND num_200 IS NOT NULL
