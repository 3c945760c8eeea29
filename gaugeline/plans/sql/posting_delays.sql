-- How long after its end each bucket was first posted.
-- uses: postings
WITH posts AS (
    SELECT feed, topic, day, bucket_start, min(block_timestamp) AS posted_at,
           posted_at - bucket_start - 300 AS delay
    FROM postings
    WHERE bucket_start IS NOT NULL
    GROUP BY 1, 2, 3, 4
), ordered AS (
    SELECT *, min(posted_at) OVER (PARTITION BY feed, topic ORDER BY bucket_start DESC) AS soonest
    FROM posts
)
SELECT feed, topic, day, count(*) AS buckets,
       list(delay ORDER BY delay)[(50 * buckets + 99) // 100] AS median_delay_secs,
       list(delay ORDER BY delay)[(95 * buckets + 99) // 100] AS p95_delay_secs,
       max(delay) AS max_delay_secs,
       count(*) FILTER (soonest < posted_at) AS out_of_order_buckets
FROM ordered
GROUP BY 1, 2, 3
