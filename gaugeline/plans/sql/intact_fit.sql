-- The fit of the intact texts alone.
-- uses: document_fit
SELECT f.*
FROM document_fit f
SEMI JOIN digest_manifest m ON m.cid = f.cid AND lower(m.sha256) = f.digest
