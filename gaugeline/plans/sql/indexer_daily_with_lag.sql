-- Each indexer's daily figures together with its lag behind peers.
-- uses: indexer_daily, indexer_seconds_behind
SELECT d.*, l.* EXCLUDE (indexer, day)
FROM indexer_daily d
JOIN indexer_seconds_behind l ON l.day = d.day AND l.indexer IS NOT DISTINCT FROM d.indexer
