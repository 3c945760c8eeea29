-- The latest hundred rows of each store table.
-- uses: store_positions
SELECT table_name,
       row_number() OVER (PARTITION BY table_name ORDER BY block_number DESC, log_index DESC)
           AS place,
       printf('%012d-%06d', block_number, log_index) AS entity_id,
       block_number, log_index, block_timestamp, tx_hash, feed
FROM store_positions
QUALIFY place <= 100
