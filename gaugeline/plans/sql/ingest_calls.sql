-- Calls whose one bytes argument can be read.
-- uses: contract_calls
WITH located AS (
    SELECT *,
           input[11:] AS arguments,
           2 * TRY_CAST('0x0' || ltrim(arguments[:64], '0') AS UINTEGER)::BIGINT + 64 AS skipped,
           arguments[skipped - 63:skipped] AS length_word,
           2 * TRY_CAST('0x0' || ltrim(length_word, '0') AS UINTEGER)::BIGINT AS digits
    FROM contract_calls
    WHERE regexp_full_match(input, '0x53b73447([0-9a-f]{2})*')
)
SELECT block_number, log_index, block_timestamp, tx_hash, feed, tx_from,
       '0x' || arguments[skipped + 1:skipped + digits] AS payload
FROM located
WHERE skipped + digits <= length(arguments)
