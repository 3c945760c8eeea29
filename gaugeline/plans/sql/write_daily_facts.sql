-- What the fact tables hold per topic and day.
-- uses: trusted_rows
SELECT topic, day, count(*) AS row_count,
       count(DISTINCT (block_number, document_log_index)) AS documents,
       count(DISTINCT (feed, start_epoch)) AS feed_buckets, sum(query_count) AS query_count
FROM trusted_rows
GROUP BY 1, 2
