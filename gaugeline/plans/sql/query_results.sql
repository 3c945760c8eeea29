-- Five-minute gateway facts.
-- uses: trusted_results
SELECT feed, start_epoch AS bucket_start, end_epoch AS bucket_end, day,
       subgraph_deployment_ipfs_hash AS deployment, lower(chain) AS chain,
       lower(gateway_id) AS gateway, COLUMNS('_(count|rate|ms|fee|fees|ts)$'),
       cid, block_number, log_index
FROM trusted_results
QUALIFY rank() OVER (PARTITION BY feed, start_epoch ORDER BY block_number, document_log_index) = 1
