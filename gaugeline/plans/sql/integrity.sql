-- The integrity status of each cid that was fetched.
-- uses: fetches, intact_documents
SELECT DISTINCT cid,
       CASE WHEN cid NOT IN (SELECT cid FROM digest_manifest) THEN 'no_digest'
            WHEN cid NOT IN (SELECT cid FROM intact_documents) THEN 'mismatch'
            ELSE 'verified' END AS status
FROM fetches
