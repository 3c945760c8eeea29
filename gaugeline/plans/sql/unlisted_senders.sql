-- The valid postings of unlisted senders.
-- uses: all_postings, postings
SELECT feed, sender, day, count(*) AS posting_count,
       count(DISTINCT topic || bucket_start) AS buckets_named,
       count(DISTINCT topic || bucket_start) FILTER (covered IS NULL) AS buckets_uncovered,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM all_postings
LEFT JOIN (
    SELECT DISTINCT feed, topic, bucket_start, true AS covered FROM postings
) USING (feed, topic, bucket_start)
WHERE sender NOT IN (SELECT address FROM publishers)
GROUP BY 1, 2, 3
