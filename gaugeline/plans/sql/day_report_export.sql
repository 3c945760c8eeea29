-- The entries of the daily JSON reports.
-- uses: indexer_daily_from_documents, document_elements
SELECT day, documents,
       row_number() OVER (PARTITION BY day ORDER BY indexer NULLS LAST) AS place,
       figures.* EXCLUDE (day)
FROM indexer_daily_from_documents figures
JOIN (
    SELECT day, count(DISTINCT (cid, digest)) AS documents FROM document_elements GROUP BY day
) USING (day)
