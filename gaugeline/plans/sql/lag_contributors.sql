-- The deployment that adds most to each indexer-day's lag.
-- uses: indexer_attempts
WITH loads AS (
    SELECT indexer, day, deployment, chain, sum(query_count) AS asked,
           sum(query_count * avg_blocks_behind) AS lagged,
           1 = row_number() OVER (
               PARTITION BY indexer, day
               ORDER BY lagged DESC NULLS LAST, deployment NULLS LAST, chain NULLS LAST
           ) AS is_top
    FROM indexer_attempts
    GROUP BY 1, 2, 3, 4
)
SELECT indexer, day, sum(lagged) / nullif(sum(asked), 0) AS blocks_behind,
       first(deployment) FILTER (is_top) AS deployment, first(chain) FILTER (is_top) AS chain,
       sum(lagged) FILTER (is_top) / sum(lagged) AS load_share,
       sum(asked) FILTER (is_top) / nullif(sum(asked), 0) AS query_share,
       sum(lagged) FILTER (NOT is_top) / nullif(sum(asked) FILTER (NOT is_top), 0)
           AS blocks_behind_without
FROM loads
GROUP BY 1, 2
HAVING sum(lagged) > 0
