-- Each topic's fields, with the form that their JSON text must have.
WITH fields AS (
    SELECT 'indexer' AS topic, unnest([
        'indexer_wallet', 'indexer_url', 'subgraph_deployment_ipfs_hash', 'chain', 'gateway_id',
        'start_epoch', 'end_epoch', 'query_count', 'num_indexer_200_responses',
        'proportion_indexer_200_responses', 'avg_indexer_latency_ms', 'max_indexer_latency_ms',
        'stdev_indexer_latency_ms', 'avg_indexer_blocks_behind', 'max_indexer_blocks_behind',
        'avg_query_fee', 'max_query_fee', 'total_query_fees'
    ]) AS field
    UNION ALL
    SELECT 'query', unnest([
        'subgraph_deployment_ipfs_hash', 'chain', 'gateway_id', 'start_epoch', 'end_epoch',
        'query_count', 'gateway_query_success_rate', 'user_attributed_error_rate',
        'avg_gateway_latency_ms', 'max_gateway_latency_ms', 'stdev_gateway_latency_ms',
        'avg_query_fee', 'max_query_fee', 'total_query_fees', 'most_recent_query_ts'
    ])
)
SELECT topic, field,
       CASE WHEN regexp_matches(field, '(wallet|url|hash|chain|id)$') THEN '".*'
            WHEN field LIKE '%epoch' THEN '[0-9]+'
            ELSE '-?[0-9].*' END AS form
FROM fields
