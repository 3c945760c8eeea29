-- Why each fetched text would be refused under each topic, or null if it fits.
-- uses: fetches, topic_names, declared_fields
WITH texts AS (
    SELECT cid, sha256(content) AS digest,
           CASE WHEN TRY(json_type(content)) = 'ARRAY' THEN TRY(content -> '$[*]') END AS items
    FROM (SELECT DISTINCT cid, content FROM fetches)
), items AS (
    SELECT digest, unnest(items) AS item FROM texts
), entries AS (
    SELECT digest, unnest(json_keys(item)) AS field, unnest(item -> '$.*')::VARCHAR AS written
    FROM items
), mistyped AS (
    SELECT DISTINCT digest, topic, true AS mistyped
    FROM entries JOIN declared_fields USING (field)
    WHERE written <> 'null'
      AND (NOT regexp_full_match(written, form)
           OR field LIKE '%epoch' AND TRY_CAST(written AS BIGINT) IS NULL)
), strays AS (
    SELECT digest FROM items WHERE json_type(item) IS DISTINCT FROM 'OBJECT'
)
SELECT topic, cid, digest, items, len(items) AS elements,
       CASE WHEN items IS NULL THEN 'not_array'
            WHEN len(items) > max_rows THEN 'too_many_rows'
            WHEN mistyped OR digest IN (SELECT digest FROM strays) THEN 'bad_element' END AS reason
FROM (SELECT *, unnest(['indexer', 'query']) AS topic FROM texts)
JOIN topic_names USING (topic)
LEFT JOIN mistyped USING (digest, topic)
