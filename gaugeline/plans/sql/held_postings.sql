-- Postings with whether their document is held.
-- uses: postings, stored_documents
SELECT *, EXISTS (
    FROM stored_documents d
    WHERE d.topic = p.topic AND d.block_number = p.block_number AND d.cid = p.cid
) AS held
FROM postings p
