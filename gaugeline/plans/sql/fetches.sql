-- The tries that got some text under a well-formed name.
SELECT folder, fetched_at, content,
       regexp_extract(file_name, '^[0-9]+_(.*)\.json(\.gz)?$', 1) AS cid
FROM fetched_documents
WHERE content IS NOT NULL AND regexp_full_match(file_name, '[0-9]+_.*\.json(\.gz)?')
