-- Each day's lag behind peers across indexers.
-- uses: indexer_seconds_behind
SELECT day, count(*) AS indexers, count(seconds_behind_peers) AS compared_indexers,
       median(seconds_behind_peers) AS median_seconds_behind_peers,
       max(seconds_behind_peers) AS max_seconds_behind_peers,
       median(share_with_block_time) AS median_share_compared,
       count(*) FILTER (seconds_behind_peers > 300) AS indexers_over_5min
FROM indexer_seconds_behind
WHERE indexer IS NOT NULL
GROUP BY day
