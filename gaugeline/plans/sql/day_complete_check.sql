-- The active feeds on which the day is not final.
-- uses: postings, day_finality
SELECT feed, day, topic, 'not fully resolved' AS differs,
       ifnull(buckets_posted, 0) AS buckets_posted, ifnull(buckets_stored, 0) AS buckets_stored,
       ifnull(unresolved_documents, 0) AS unresolved_documents
FROM (SELECT DISTINCT feed, DATE '2025-03-11' AS day, unnest(['indexer', 'query']) AS topic
      FROM postings)
LEFT JOIN day_finality USING (feed, day, topic)
WHERE is_final IS NOT TRUE
