-- Runs of consecutive bad buckets.
-- uses: bad_bucket_alerts, judged_buckets
SELECT *,
       EXISTS (FROM judged_buckets j
               WHERE j.indexer = runs.indexer AND j.bucket_start = incident_end AND NOT is_bad)
           AS recovered
FROM (
    SELECT indexer, bucket_start - 300 * (streak - 1) AS incident_start,
           max(bucket_start) + 300 AS incident_end, count(*) AS buckets,
           sum(query_count) AS query_count, sum(query_count) - sum(num_200) AS failed_queries,
           min(success_rate) AS worst_success_rate
    FROM bad_bucket_alerts
    GROUP BY 1, 2
) runs
