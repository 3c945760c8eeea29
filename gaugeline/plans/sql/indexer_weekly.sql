-- Each indexer's weekly figures, straight from its buckets.
-- uses: indexer_attempts
SELECT indexer, date_trunc('week', day)::DATE AS week_start, count(DISTINCT day) AS days,
       sum(asked) AS query_count, sum(served) AS num_200,
       num_200 / nullif(query_count, 0) AS success_rate,
       sum(waited) / nullif(query_count, 0) AS latency_ms,
       sum(lagged) / nullif(query_count, 0) AS blocks_behind,
       sum(fees) AS total_query_fees, total_query_fees / nullif(query_count, 0) AS avg_query_fee,
       count(*) AS buckets,
       count(CASE WHEN asked >= 50 AND served < 0.9 * asked THEN 1 END) AS bad_buckets
FROM (
    SELECT indexer, day, bucket_start, sum(query_count) AS asked, sum(num_200) AS served,
           sum(query_count * avg_latency_ms) AS waited,
           sum(query_count * avg_blocks_behind) AS lagged, sum(total_query_fees) AS fees
    FROM indexer_attempts
    GROUP BY 1, 2, 3
)
GROUP BY 1, 2
