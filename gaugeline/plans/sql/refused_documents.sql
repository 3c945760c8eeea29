-- Requested, intact documents that misfit.
-- uses: document_requests, intact_fit
SELECT topic, block_number, cid, reason, elements
FROM document_requests JOIN intact_fit USING (topic, cid)
WHERE reason IS NOT NULL
