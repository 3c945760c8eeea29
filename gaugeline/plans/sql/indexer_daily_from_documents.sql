-- Each indexer's daily figures straight from raw documents.
-- uses: document_elements
SELECT indexer, day, sum(asked) AS query_count, sum(served) AS num_200,
       num_200 / nullif(query_count, 0) AS success_rate,
       sum(waited) / nullif(query_count, 0) AS latency_ms,
       sum(lagged) / nullif(query_count, 0) AS blocks_behind,
       sum(fees) AS total_query_fees,
       count(*) AS buckets,
       count(CASE WHEN asked >= 50 AND served < 0.9 * asked THEN 1 END) AS bad_buckets,
       first(bucket_start ORDER BY served / asked NULLS LAST, bucket_start)
           FILTER (asked >= 50) AS worst_bucket_start
FROM (
    SELECT indexer, day, bucket_start, sum(query_count) AS asked, sum(num_200) AS served,
           sum(query_count * avg_latency_ms) AS waited,
           sum(query_count * avg_blocks_behind) AS lagged, sum(total_query_fees) AS fees
    FROM document_elements
    GROUP BY 1, 2, 3
)
GROUP BY 1, 2
