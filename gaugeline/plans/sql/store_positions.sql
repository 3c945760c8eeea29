-- The columns that all five store tables share.
-- uses: document_records, stored_rows
SELECT table_name, block_number, log_index, block_timestamp, tx_hash, address AS feed, _seq
FROM (
    SELECT 'payload_calls' AS table_name, * FROM payload_calls
    UNION ALL BY NAME
    SELECT topic || '_payloads' AS table_name, * FROM document_records
    UNION ALL BY NAME
    SELECT if(topic = 'indexer', 'attempt_rows', 'result_rows') AS table_name, * FROM stored_rows
)
