-- Each admitted document with its rows and queries.
-- uses: admitted_documents
SELECT topic, block_number, cid, feed, source_log_index, elements AS row_count,
       list_sum([(item ->> 'query_count')::DOUBLE FOR item IN items]) AS query_count
FROM admitted_documents
