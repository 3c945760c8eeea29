-- Network figures by day and chain, with subtotals.
-- uses: indexer_attempts
SELECT ['day_chain', 'day', 'chain', 'all'][1 + grouping(day, chain)] AS grain, day, chain,
       sum(COLUMNS(['query_count', 'num_200'])),
       sum(num_200) / nullif(sum(query_count), 0) AS success_rate,
       sum(query_count * avg_latency_ms) / nullif(sum(query_count), 0) AS latency_ms,
       sum(total_query_fees) AS total_query_fees,
       count(DISTINCT indexer) AS indexers, count(DISTINCT deployment) AS deployments
FROM indexer_attempts
GROUP BY CUBE (day, chain)
HAVING count(*) > 0
