-- Each indexer's daily figures from the store with the landing area added to it.
-- uses: grown_attempts
WITH per_bucket AS (
    SELECT indexer, day, bucket_start, sum(query_count) AS asked, sum(num_200) AS served,
           sum(query_count * avg_latency_ms) AS waited,
           sum(query_count * avg_blocks_behind) AS lagged, sum(total_query_fees) AS fees,
           list(json_array(deployment, chain, gateway)::VARCHAR) AS served_on
    FROM grown_attempts
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, asked >= 50 AND 1 = row_number() OVER (
        PARTITION BY indexer, day, asked >= 50 ORDER BY served / asked NULLS LAST, bucket_start
    ) AS is_worst
    FROM per_bucket
)
SELECT indexer, day, sum(asked) AS query_count, sum(served) AS num_200,
       sum(served) / nullif(query_count, 0) AS success_rate,
       sum(waited) / nullif(query_count, 0) AS latency_ms,
       sum(lagged) / nullif(query_count, 0) AS blocks_behind,
       sum(fees) AS total_query_fees, sum(fees) / nullif(query_count, 0) AS avg_query_fee,
       list_unique(flatten(list(served_on)))::BIGINT AS allocations, count(*) AS buckets,
       count(CASE WHEN asked >= 50 AND served < 0.9 * asked THEN 1 END) AS bad_buckets,
       first(bucket_start) FILTER (is_worst) AS worst_bucket_start,
       first(served / asked) FILTER (is_worst) AS worst_bucket_success_rate,
       first(asked) FILTER (is_worst) AS worst_bucket_queries
FROM ranked
GROUP BY 1, 2
