-- Each known indexer's daily sums on each known deployment.
-- uses: indexer_attempts
SELECT deployment, chain, day, indexer, sum(query_count) AS asked, sum(num_200) AS served,
       sum(query_count * avg_latency_ms) AS waited, sum(total_query_fees) AS fees
FROM indexer_attempts
WHERE indexer || deployment || chain IS NOT NULL
GROUP BY 1, 2, 3, 4
