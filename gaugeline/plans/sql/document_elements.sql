-- The placeable elements of every distinct fitting indexer document, trusted or not.
-- uses: document_fit, fetches
SELECT cid, digest, lower(item ->> 'indexer_wallet') AS indexer,
       bucket_start, epoch_ms(1000 * bucket_start)::DATE AS day,
       (item ->> 'query_count')::DOUBLE AS query_count,
       ifnull((item ->> 'num_indexer_200_responses')::DOUBLE,
              query_count * (item ->> 'proportion_indexer_200_responses')::DOUBLE) AS num_200,
       (item ->> 'avg_indexer_latency_ms')::DOUBLE AS avg_latency_ms,
       (item ->> 'avg_indexer_blocks_behind')::DOUBLE AS avg_blocks_behind,
       (item ->> 'total_query_fees')::DOUBLE AS total_query_fees
FROM (
    SELECT *, (item ->> 'start_epoch')::BIGINT AS bucket_start
    FROM (
        SELECT cid, digest, unnest(items) AS item
        FROM document_fit
        WHERE topic = 'indexer' AND reason IS NULL
          AND (cid, digest) IN (SELECT cid, sha256(content) FROM fetches WHERE folder = 'indexer')
    )
)
WHERE bucket_start BETWEEN 1000080000 AND 9999935999
