-- The store's typed rows of both topics.
SELECT 'indexer' AS topic, * FROM attempt_rows
UNION ALL BY NAME
SELECT 'query' AS topic, * FROM result_rows
