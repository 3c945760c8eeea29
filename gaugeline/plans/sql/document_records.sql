-- The store's documents of both topics, verified or not.
SELECT 'indexer' AS topic, * FROM indexer_payloads
UNION ALL BY NAME
SELECT 'query' AS topic, * FROM query_payloads
