-- Each indexer's figures over the seven days ending on each of its days.
-- uses: indexer_daily, allocation_daily
WITH days AS (
    SELECT d.indexer, d.day, d.query_count AS asked, d.num_200 AS served,
           d.total_query_fees AS fees, d.bad_buckets AS bad,
           sum(latency_x_queries) AS waited, sum(blocks_behind_x_queries) AS lagged
    FROM indexer_daily d
    JOIN allocation_daily a ON a.day = d.day AND a.indexer IS NOT DISTINCT FROM d.indexer
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT ending.indexer, ending.day, count(*) AS days_seen, sum(asked) AS query_count,
       sum(served) AS num_200, num_200 / nullif(query_count, 0) AS success_rate,
       sum(waited) / nullif(query_count, 0) AS latency_ms,
       sum(lagged) / nullif(query_count, 0) AS blocks_behind,
       sum(fees) AS total_query_fees, sum(bad)::BIGINT AS bad_buckets
FROM (SELECT indexer, day FROM days) ending
JOIN days ON days.indexer IS NOT DISTINCT FROM ending.indexer
         AND days.day BETWEEN ending.day - 6 AND ending.day
GROUP BY 1, 2
