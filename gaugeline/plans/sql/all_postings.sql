-- The postings in all stored calls, from any sender.
-- uses: topic_names
WITH messages AS (
    SELECT *, TRY(decode(from_hex(_payload[3:]))::JSON) AS message
    FROM payload_calls
    WHERE length(_payload) % 2 = 0
), members AS (
    SELECT *, unnest(list_append(message -> '$[*]', message)) AS member FROM messages
)
SELECT address AS feed, lower(tx_from) AS sender, block_number, log_index, block_timestamp, topic,
       member ->> 'hash' AS cid,
       TRY_CAST(TRY_CAST(member ->> 'timestamp' AS DOUBLE) - 300 AS BIGINT) AS bucket_start,
       epoch_ms(1000 * bucket_start)::DATE AS day
FROM members
JOIN topic_names ON wire_name = (member ->> 'topic')
