-- How much each deployment's day depends on one indexer.
-- uses: peer_days
SELECT deployment, chain, day, count(*) AS indexers,
       count(*) FILTER (asked >= 100) AS credible_indexers, sum(asked) AS query_count,
       first(indexer ORDER BY asked DESC, indexer) AS top_indexer, max(part) AS top_share,
       sum(part * part) AS concentration
FROM (
    SELECT *, asked / sum(asked) OVER (PARTITION BY deployment, chain, day) AS part
    FROM peer_days
    WHERE asked > 0
)
GROUP BY 1, 2, 3
