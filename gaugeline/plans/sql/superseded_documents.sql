-- The trusted documents that lose a bucket to an earlier one.
-- uses: trusted_rows
SELECT *, first(block_number) OVER contest AS winner_block_number,
       first(cid) OVER contest AS winner_cid
FROM (
    SELECT topic, feed, start_epoch AS bucket_start, block_number, document_log_index,
           min(cid) AS cid, count(*) AS row_count, sum(query_count) AS query_count
    FROM trusted_rows
    GROUP BY 1, 2, 3, 4, 5
)
WINDOW contest AS (PARTITION BY topic, feed, bucket_start ORDER BY block_number, document_log_index)
QUALIFY row_number() OVER contest > 1
