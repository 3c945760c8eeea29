-- Healthy-looking weeks that had bad buckets.
-- uses: indexer_bucket, judged_buckets
WITH weeks AS (
    SELECT indexer, date_trunc('week', day)::DATE AS week_start, sum(query_count) AS query_count,
           sum(num_200) / nullif(sum(query_count), 0) AS success_rate
    FROM indexer_bucket
    GROUP BY 1, 2
), costliest AS (
    SELECT indexer, date_trunc('week', day)::DATE AS week_start,
           count(*) OVER in_week AS bad_buckets,
           sum(query_count - num_200) OVER in_week AS failed_in_bad_buckets,
           bucket_start AS costliest_bucket_start, query_count AS costliest_bucket_queries,
           num_200 AS costliest_bucket_num_200
    FROM judged_buckets
    WHERE is_bad
    WINDOW in_week AS (PARTITION BY indexer, week_start)
    QUALIFY row_number() OVER (in_week ORDER BY query_count - num_200 DESC, bucket_start) = 1
)
SELECT * FROM weeks JOIN costliest USING (indexer, week_start) WHERE success_rate >= 0.9
