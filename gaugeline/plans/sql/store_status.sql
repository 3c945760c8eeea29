-- How much each store table holds per feed.
-- uses: store_positions
SELECT table_name, feed, count(*) AS row_count, min(block_number) AS first_block,
       max(block_number) AS last_block, max(block_timestamp) AS last_block_time,
       max(_seq) AS last_seq
FROM store_positions
GROUP BY 1, 2
