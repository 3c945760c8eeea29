-- The segments of at most about 4 MiB that each store table's blocks fall into.
WITH sized AS (
    SELECT 'payload_calls' AS table_name, block_number, 4 * 8 + strlen(concat(
        *COLUMNS(lambda name: NOT regexp_matches(name, 'number$|timestamp$|index$|_seq|element'))
    )) AS bytes FROM payload_calls
    UNION ALL
    SELECT 'indexer_payloads' AS table_name, block_number, 4 * 8 + strlen(concat(
        *COLUMNS(lambda name: NOT regexp_matches(name, 'number$|timestamp$|index$|_seq|element'))
    )) AS bytes FROM indexer_payloads
    UNION ALL
    SELECT 'query_payloads' AS table_name, block_number, 4 * 8 + strlen(concat(
        *COLUMNS(lambda name: NOT regexp_matches(name, 'number$|timestamp$|index$|_seq|element'))
    )) AS bytes FROM query_payloads
    UNION ALL
    SELECT 'attempt_rows' AS table_name, block_number, 7 * 8 + strlen(concat(
        *COLUMNS(lambda name: NOT regexp_matches(name, 'number$|timestamp$|index$|_seq|element'))
    )) AS bytes FROM attempt_rows
    UNION ALL
    SELECT 'result_rows' AS table_name, block_number, 7 * 8 + strlen(concat(
        *COLUMNS(lambda name: NOT regexp_matches(name, 'number$|timestamp$|index$|_seq|element'))
    )) AS bytes FROM result_rows
), placed AS (
    SELECT *, sum(bytes) OVER (PARTITION BY table_name ORDER BY block_number)
              - sum(bytes) OVER (PARTITION BY table_name, block_number) AS below
    FROM sized
)
SELECT table_name, (below // 4194304)::BIGINT AS segment, min(block_number) AS first_block,
       max(block_number) AS last_block, count(*) AS row_count, sum(bytes)::BIGINT AS row_bytes
FROM placed
GROUP BY 1, 2
