-- How many offending rows each check finds.
-- uses: parity_check, freshness_check, day_resolution_check, day_complete_check
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'parity_check' AS check_name, count(*) AS failures FROM parity_check
    UNION ALL SELECT 'freshness_check', count(*) FROM freshness_check
    UNION ALL SELECT 'day_resolution_check', count(*) FROM day_resolution_check
    UNION ALL SELECT 'day_complete_check', count(*) FROM day_complete_check
)
