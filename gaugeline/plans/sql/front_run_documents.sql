-- Rejected documents that a publisher named too.
-- uses: rejected_documents, postings, counted_buckets
SELECT topic, block_number, cid, feed, log_index AS publisher_log_index, bucket_start, row_count,
       CASE WHEN bucket_start IS NOT NULL THEN held.day IS NULL END AS bucket_lost
FROM rejected_documents
JOIN postings USING (topic, block_number, cid)
LEFT JOIN counted_buckets held USING (topic, feed, bucket_start)
QUALIFY 1 = row_number() OVER (
    PARTITION BY topic, block_number, cid ORDER BY log_index, bucket_start NULLS LAST
)
