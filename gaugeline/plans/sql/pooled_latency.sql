-- Each indexer's daily latency spread, in two passes.
-- uses: indexer_attempts
WITH measured AS (
    SELECT *, avg_latency_ms - min(avg_latency_ms) OVER (PARTITION BY indexer, day) AS excess
    FROM indexer_attempts
    WHERE query_count > 0 AND avg_latency_ms IS NOT NULL
), centred AS (
    SELECT *,
           excess - sum(query_count * excess) OVER in_day / sum(query_count) OVER in_day AS distance
    FROM measured
    WINDOW in_day AS (PARTITION BY indexer, day)
)
SELECT indexer, day, sum(query_count) AS measured_queries,
       sum(query_count * avg_latency_ms) / measured_queries AS mean_latency_ms,
       sqrt(sum(query_count * (ifnull(stdev_latency_ms, 0) ^ 2 + distance ^ 2)) / measured_queries)
           AS stdev_latency_ms,
       max(max_latency_ms) AS max_latency_ms
FROM centred
GROUP BY 1, 2
