-- Each day's traffic on chains without a block time.
-- uses: indexer_attempts
SELECT day, chain, sum(query_count) AS query_count,
       sum(query_count) / nullif(sum(sum(query_count)) OVER (PARTITION BY day), 0) AS share_of_day,
       count(DISTINCT deployment) AS deployments, count(DISTINCT indexer) AS indexers
FROM indexer_attempts
GROUP BY 1, 2
QUALIFY chain IS NULL OR chain NOT IN (SELECT chain FROM chain_block_times)
