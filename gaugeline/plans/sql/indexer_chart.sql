-- The performance chart's table.
-- uses: indexer_daily_with_lag, indexer_attempts, day_finality
WITH sources AS (
    SELECT indexer, day, bool_and(is_final IS TRUE) AS is_final,
           first(indexer_url ORDER BY bucket_start DESC, block_number DESC, log_index DESC)
               FILTER (indexer_url IS NOT NULL) AS indexer_url
    FROM indexer_attempts
    LEFT JOIN (FROM day_finality WHERE topic = 'indexer') USING (feed, day)
    GROUP BY 1, 2
)
SELECT d.indexer, d.day, indexer_url, query_count, success_rate, latency_ms, total_query_fees,
       bad_buckets, seconds_behind_peers, share_queries_over_5min_behind, share_with_block_time,
       query_count / nullif(sum(query_count) OVER (PARTITION BY d.day), 0) AS network_share,
       is_final
FROM indexer_daily_with_lag d
JOIN sources s ON s.day = d.day AND s.indexer IS NOT DISTINCT FROM d.indexer
