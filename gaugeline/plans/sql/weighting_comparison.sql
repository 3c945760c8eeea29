-- Each indexer-day under proper and improper weightings.
-- uses: indexer_attempts
SELECT indexer, day, sum(num_200) / nullif(sum(query_count), 0) AS success_rate,
       avg(num_200 / nullif(query_count, 0)) AS mean_of_rates,
       sum(query_count * avg_latency_ms) / nullif(sum(query_count), 0) AS latency_by_queries,
       sum(num_200 * avg_latency_ms) / nullif(sum(num_200), 0) AS latency_by_successes,
       abs(latency_by_queries - latency_by_successes) > 0.2 * latency_by_queries
           AS moved_over_20_percent
FROM indexer_attempts
GROUP BY 1, 2
