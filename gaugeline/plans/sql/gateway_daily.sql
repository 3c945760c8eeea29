-- What users got from each gateway beside what indexers delivered.
-- uses: query_results, indexer_attempts
SELECT gateway, chain, day, sum(asked) AS query_count,
       sum(asked * gateway_query_success_rate) / nullif(query_count, 0) AS success_rate,
       sum(asked * user_attributed_error_rate) / nullif(query_count, 0) AS user_error_rate,
       sum(asked * avg_gateway_latency_ms) / nullif(query_count, 0) AS latency_ms,
       sum(total_query_fees) AS total_query_fees, sum(tried) AS attempts,
       sum(num_200) / nullif(attempts, 0) AS attempt_success_rate,
       attempts / nullif(query_count, 0) AS attempts_per_query
FROM (
    SELECT * RENAME (query_count AS asked) FROM query_results
    UNION ALL BY NAME
    SELECT gateway, chain, day, query_count AS tried, num_200 FROM indexer_attempts
)
GROUP BY 1, 2, 3
