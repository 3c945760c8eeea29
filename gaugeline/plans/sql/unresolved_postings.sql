-- The postings that still wait for their document, and why.
-- uses: held_postings, document_records
SELECT feed, block_number, log_index, topic, cid, bucket_start, day,
       CASE WHEN cid IS NULL THEN 'no_hash' WHEN recorded THEN 'unverified'
            ELSE 'not_stored' END AS reason
FROM held_postings
LEFT JOIN (
    SELECT DISTINCT topic, block_number, cid, true AS recorded FROM document_records
) USING (topic, block_number, cid)
WHERE NOT held
