-- Top-level transactions to declared feeds.
SELECT DISTINCT t.block_number, t.log_index, t.block_timestamp, t.tx_hash,
       f.address AS feed,
       CASE WHEN length(t.input) >= 10 THEN lower(t.input[:10]) END AS selector,
       lower(t.input) AS input,
       lower(t.tx_from) AS tx_from
FROM landed_transactions t
JOIN feeds f ON f.address = lower(t.address) AND f.start_block <= t.block_number
WHERE t.call_depth = 0
