-- Whether each indexer's bad cells were alone, shared or its own.
-- uses: indexer_attempts
WITH cells AS (
    SELECT indexer, deployment, chain, day, bucket_start, sum(query_count) AS asked,
           sum(num_200) AS served, served < 0.9 * asked AS is_bad
    FROM indexer_attempts
    WHERE indexer || deployment || chain IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
    HAVING asked >= 50 AND served IS NOT NULL
), compared AS (
    SELECT *, (
        SELECT bool_and(peer.is_bad) FROM cells peer
        WHERE peer.deployment = own.deployment AND peer.chain = own.chain
          AND peer.bucket_start = own.bucket_start AND peer.indexer <> own.indexer
    ) AS peers_bad
    FROM cells own
)
SELECT indexer, day, count(*) AS judged_cells, count(*) FILTER (is_bad) AS bad_cells,
       count(*) FILTER (is_bad AND peers_bad IS NULL) AS alone_cells,
       count(*) FILTER (is_bad AND peers_bad) AS shared_cells,
       count(*) FILTER (is_bad AND NOT peers_bad) AS own_cells,
       ifnull(sum(asked - served) FILTER (is_bad AND NOT peers_bad), 0) AS own_failed_queries
FROM compared
GROUP BY 1, 2
