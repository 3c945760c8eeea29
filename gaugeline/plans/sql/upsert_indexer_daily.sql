-- The indexer-day table after its second instalment, with what that changed.
-- uses: indexer_daily, trusted_attempts
WITH cut AS (
    SELECT min(_seq) FROM indexer_payloads WHERE block_timestamp >= epoch(DATE '2025-03-14')
), aged AS (
    SELECT t.*, ifnull(d._seq >= (FROM cut), false) AS is_new
    FROM trusted_attempts t
    JOIN indexer_payloads d ON (d.block_number, d.log_index) = (t.block_number, document_log_index)
), first_table AS (
    SELECT lower(indexer_wallet) AS indexer, day
    FROM aged
    WHERE NOT is_new
    QUALIFY 1 = rank() OVER (
        PARTITION BY feed, start_epoch ORDER BY block_number, document_log_index
    )
)
SELECT *,
       CASE WHEN NOT EXISTS (
                FROM first_table f WHERE f.day = d.day AND f.indexer IS NOT DISTINCT FROM d.indexer
            ) THEN 'inserted'
            WHEN day IN (SELECT day FROM aged WHERE is_new) THEN 'refreshed'
            ELSE 'kept' END AS change_kind
FROM indexer_daily d
