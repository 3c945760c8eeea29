-- The trusted rows of both topics.
-- uses: trusted_attempts, trusted_results
SELECT 'indexer' AS topic, * FROM trusted_attempts
UNION ALL BY NAME
SELECT 'query' AS topic, * FROM trusted_results
