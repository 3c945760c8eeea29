-- Every day of each feed's span with its completeness.
-- uses: postings, day_finality
WITH days AS (
    SELECT feed,
           unnest(range(min(bucket_start) // 86400 * 86400, max(bucket_start) + 1, 86400))
               AS midnight
    FROM postings
    WHERE bucket_start BETWEEN 1000080000 AND 9999935999
    GROUP BY feed
), calendar AS (
    SELECT *, epoch_ms(1000 * midnight)::DATE AS day, unnest(['indexer', 'query']) AS topic
    FROM days
)
SELECT feed, topic, day, midnight AS first_start_epoch, midnight + 86399 AS last_start_epoch,
       ifnull(f.buckets_posted, 0) AS buckets_posted,
       ifnull(f.buckets_stored, 0) AS buckets_stored,
       ifnull(f.unresolved_documents, 0) AS unresolved_documents,
       CASE WHEN is_final IS NULL THEN 'silent' WHEN is_final THEN 'final'
            WHEN f.unresolved_documents > 0 THEN 'unresolved' ELSE 'gaps' END AS status
FROM calendar LEFT JOIN day_finality f USING (feed, day, topic)
