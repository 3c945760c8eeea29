-- The integrity status of each request.
-- uses: document_requests, integrity, intact_documents
SELECT topic, block_number, cid, coalesce(status, 'unfetched') AS status,
       verified_at, strlen(content) AS content_bytes
FROM document_requests
LEFT JOIN integrity USING (cid)
LEFT JOIN intact_documents USING (cid)
