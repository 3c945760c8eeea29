-- The indexer-days on which served and recomputed figures differ.
-- uses: indexer_daily_from_documents, landed_indexer_daily
WITH sides AS (
    SELECT 'expected' AS side, * FROM indexer_daily_from_documents
    UNION ALL BY NAME
    SELECT 'actual' AS side, * FROM landed_indexer_daily
), figures AS (
    SELECT side, day, indexer, unnest(range(9)) AS turn,
           unnest(['query_count', 'num_200', 'buckets', 'bad_buckets', 'worst_bucket_start',
                   'success_rate', 'latency_ms', 'blocks_behind', 'total_query_fees']) AS figure,
           unnest([query_count, num_200, buckets, bad_buckets, worst_bucket_start,
                   success_rate, latency_ms, blocks_behind, total_query_fees]) AS amount
    FROM sides
), compared AS (
    SELECT day, indexer, turn, figure, list(side) AS present,
           count(amount) AS known, min(amount) AS low, max(amount) AS high
    FROM figures
    GROUP BY 1, 2, 3, 4
)
SELECT day, indexer,
       first(CASE WHEN present = ['actual'] THEN 'not in reference'
                  WHEN present = ['expected'] THEN 'not in result'
                  ELSE figure END ORDER BY turn) AS differs
FROM compared
WHERE len(present) = 1 OR known = 1
   OR high - low > if(turn < 5, 0, 1e-9) * greatest(abs(low), abs(high), 1e-12)
GROUP BY day, indexer
