-- The typed elements of admitted gateway documents.
-- uses: admitted_documents
SELECT feed, block_number, source_log_index, cid, element,
       item ->> 'subgraph_deployment_ipfs_hash' AS subgraph_deployment_ipfs_hash,
       item ->> 'chain' AS chain,
       item ->> 'gateway_id' AS gateway_id,
       (item ->> 'start_epoch')::BIGINT AS start_epoch,
       (item ->> 'end_epoch')::BIGINT AS end_epoch,
       (item ->> 'query_count')::DOUBLE AS query_count,
       (item ->> 'gateway_query_success_rate')::DOUBLE AS gateway_query_success_rate,
       (item ->> 'user_attributed_error_rate')::DOUBLE AS user_attributed_error_rate,
       (item ->> 'avg_gateway_latency_ms')::DOUBLE AS avg_gateway_latency_ms,
       (item ->> 'max_gateway_latency_ms')::DOUBLE AS max_gateway_latency_ms,
       (item ->> 'stdev_gateway_latency_ms')::DOUBLE AS stdev_gateway_latency_ms,
       (item ->> 'avg_query_fee')::DOUBLE AS avg_query_fee,
       (item ->> 'max_query_fee')::DOUBLE AS max_query_fee,
       (item ->> 'total_query_fees')::DOUBLE AS total_query_fees,
       (item ->> 'most_recent_query_ts')::DOUBLE AS most_recent_query_ts
FROM (
    SELECT *, unnest(items) AS item, unnest(range(elements)) AS element
    FROM admitted_documents WHERE topic = 'query'
)
