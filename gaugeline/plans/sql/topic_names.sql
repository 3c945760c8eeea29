-- The two topics, with their names on the wire and their caps.
SELECT 'indexer' AS topic, 'gateway_indexer_attempt_qos_5_minutes_prod_v3' AS wire_name,
       16384 AS max_rows
UNION ALL
SELECT 'query', 'gateway_query_result_qos_5_minutes_prod_v3', 8192
