-- Requested, intact documents that fit.
-- uses: document_requests, intact_fit
SELECT topic, block_number, cid, feed, source_log_index, tx_from, items, elements
FROM document_requests JOIN intact_fit USING (topic, cid)
WHERE reason IS NULL
