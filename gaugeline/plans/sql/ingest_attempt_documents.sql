-- The typed elements of admitted indexer documents.
-- uses: admitted_documents
SELECT feed, block_number, source_log_index, cid, element,
       item ->> 'indexer_wallet' AS indexer_wallet,
       item ->> 'indexer_url' AS indexer_url,
       item ->> 'subgraph_deployment_ipfs_hash' AS subgraph_deployment_ipfs_hash,
       item ->> 'chain' AS chain,
       item ->> 'gateway_id' AS gateway_id,
       (item ->> 'start_epoch')::BIGINT AS start_epoch,
       (item ->> 'end_epoch')::BIGINT AS end_epoch,
       (item ->> 'query_count')::DOUBLE AS query_count,
       (item ->> 'num_indexer_200_responses')::DOUBLE AS num_indexer_200_responses,
       (item ->> 'proportion_indexer_200_responses')::DOUBLE AS proportion_indexer_200_responses,
       (item ->> 'avg_indexer_latency_ms')::DOUBLE AS avg_indexer_latency_ms,
       (item ->> 'max_indexer_latency_ms')::DOUBLE AS max_indexer_latency_ms,
       (item ->> 'stdev_indexer_latency_ms')::DOUBLE AS stdev_indexer_latency_ms,
       (item ->> 'avg_indexer_blocks_behind')::DOUBLE AS avg_indexer_blocks_behind,
       (item ->> 'max_indexer_blocks_behind')::DOUBLE AS max_indexer_blocks_behind,
       (item ->> 'avg_query_fee')::DOUBLE AS avg_query_fee,
       (item ->> 'max_query_fee')::DOUBLE AS max_query_fee,
       (item ->> 'total_query_fees')::DOUBLE AS total_query_fees
FROM (
    SELECT *, unnest(items) AS item, unnest(range(elements)) AS element
    FROM admitted_documents WHERE topic = 'indexer'
)
