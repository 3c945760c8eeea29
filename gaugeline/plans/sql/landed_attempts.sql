-- The landing area's counted five-minute rows.
-- uses: ingest_attempt_documents, ingest_calls
SELECT lower(indexer_wallet) AS indexer, subgraph_deployment_ipfs_hash AS deployment,
       lower(chain) AS chain, lower(gateway_id) AS gateway,
       start_epoch AS bucket_start, epoch_ms(1000 * start_epoch)::DATE AS day, query_count,
       ifnull(num_indexer_200_responses, query_count * proportion_indexer_200_responses) AS num_200,
       avg_indexer_latency_ms AS avg_latency_ms, avg_indexer_blocks_behind AS avg_blocks_behind,
       total_query_fees
FROM ingest_attempt_documents
WHERE start_epoch BETWEEN 1000080000 AND 9999935999
  AND (block_number, source_log_index) IN (
      SELECT block_number, log_index FROM ingest_calls JOIN publishers ON address = tx_from
  )
QUALIFY rank() OVER (
    PARTITION BY feed, start_epoch ORDER BY block_number, source_log_index, cid
) = 1
