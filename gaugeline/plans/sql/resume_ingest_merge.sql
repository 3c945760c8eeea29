-- The documents of the store once the landing area is merged into it.
-- uses: admitted_documents, document_records, stored_rows
SELECT topic, block_number, cid, 'store' AS origin, count(element) AS row_count
FROM (SELECT DISTINCT topic, block_number, cid FROM document_records)
LEFT JOIN stored_rows USING (topic, block_number, cid)
GROUP BY 1, 2, 3
UNION ALL
SELECT topic, block_number, cid, 'landed', elements
FROM admitted_documents ANTI JOIN document_records USING (topic, block_number, cid)
