-- When each sender was active on a feed.
WITH spans AS (
    SELECT address AS feed, lower(tx_from) AS sender,
           bool_or(lower(tx_from) IN (SELECT address FROM publishers)) AS listed, count(*) AS calls,
           min(block_number) AS first_block, max(block_number) AS last_block,
           min(block_timestamp) AS first_time, max(block_timestamp) AS last_time
    FROM payload_calls
    GROUP BY 1, 2
)
SELECT *, (
    SELECT count(*) FROM spans other
    WHERE other.listed AND other.feed = own.feed AND other.sender <> own.sender
      AND greatest(other.first_block, own.first_block) <= least(other.last_block, own.last_block)
) AS overlapping_publishers
FROM spans own
