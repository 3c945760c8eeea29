-- The texts that have their manifest digest.
-- uses: fetches
SELECT cid, content, min(fetched_at) AS verified_at
FROM fetches JOIN digest_manifest m USING (cid)
WHERE sha256(content) = lower(m.sha256)
GROUP BY cid, content
