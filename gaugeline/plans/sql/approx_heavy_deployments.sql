-- The deployments with at least one percent of a day's gateway queries.
-- uses: query_results
SELECT day, deployment, sum(query_count) AS estimated_queries,
       sum(sum(query_count)) OVER (PARTITION BY day) AS day_queries
FROM query_results
WHERE deployment IS NOT NULL AND query_count > 0
GROUP BY 1, 2
QUALIFY 100 * estimated_queries >= day_queries
