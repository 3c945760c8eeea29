-- The runs of buckets that were never posted.
-- uses: postings
SELECT feed, topic, bucket_start + 300 AS gap_start, next_start AS gap_end,
       (next_start - bucket_start - 1) // 300 AS missing_buckets
FROM (
    SELECT *, lead(bucket_start) OVER (PARTITION BY feed, topic ORDER BY bucket_start) AS next_start
    FROM postings
)
WHERE next_start > bucket_start + 300
