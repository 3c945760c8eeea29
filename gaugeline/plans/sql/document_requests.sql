-- The documents that landed calls name, each with its first call.
-- uses: ingest_calls, topic_names
WITH messages AS (
    SELECT *, TRY(decode(from_hex(payload[3:]))::JSON) AS message FROM ingest_calls
), members AS (
    SELECT *, unnest(list_append(message -> '$[*]', message)) AS member FROM messages
)
SELECT topic, block_number, member ->> 'hash' AS cid,
       min(log_index) AS source_log_index,
       first(feed ORDER BY log_index) AS feed,
       first(tx_from ORDER BY log_index) AS tx_from,
       count(DISTINCT log_index) AS naming_calls
FROM members
JOIN topic_names ON wire_name = (member ->> 'topic')
WHERE json_type(member, '$.hash') = 'VARCHAR'
GROUP BY 1, 2, 3
